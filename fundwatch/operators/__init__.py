"""DataFrame transformations that compute the metrics used in reports and analyses."""
