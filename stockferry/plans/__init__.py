"""Load plans: DataFrames that define the rows each load should insert into the target. This package never writes."""
