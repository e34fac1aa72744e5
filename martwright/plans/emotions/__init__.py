"""Data auditing, keyword extraction and classification for short posts labelled with one of six emotions."""
