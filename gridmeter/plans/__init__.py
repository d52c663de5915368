"""Jobs over a data folder: each reads the tables it needs and returns a result.

Every function here takes a SparkSession and the folder holding the meter
tables (``meter_readings``, ``devices``, ``tariff_rates``,
``reading_lines`` as Parquet) and returns a lazy DataFrame.
"""
