"""DataFrame transformations and estimators that are independent of the input's location."""
