"""Parcel-locker warehouse: builds district decisions from a registry, manual spreadsheets and household statistics."""
