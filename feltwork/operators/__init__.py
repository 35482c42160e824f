"""DataFrame transformations. They are independent of storage paths and can be chained with ``DataFrame.transform``."""
