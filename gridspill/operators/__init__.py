"""DataFrame-to-DataFrame transformations, independent of storage paths.

Raw data may be heavily skewed by region, so raw rows are only ever filtered and aggregated, which Spark does map-side
first. Windows and joins by region run after that, when each region has one row per reporting interval: about 8,760 a
year, regardless of the number of plants.
"""
