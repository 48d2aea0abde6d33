"""irradiant: DataFrame operators for geo-located sensor time series on Apache Spark.

The first use is site-level solar-irradiance forecasting: split readings by
site, group sites into regions, build hourly regional, calendar, sun-position
and weather features, fill gaps, train boosted-tree regressors, blend their
predictions and write prediction tables.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions and MLlib.
"""

__version__ = "0.1.0"
