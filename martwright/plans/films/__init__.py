"""Cinema data: daily charts from a JSON feed, plus film metadata and critic reviews from landed web pages."""
