"""airlens: air-quality and weather analytics as Spark DataFrame jobs.

Raw PM2.5 and weather readings land in append-only tables; the library turns
them into daily city figures, sensor-error flags, air-quality bands, rankings,
weather correlations, forecasts, station searches and data-quality reports.
Every operator is a function from DataFrames to a DataFrame, so Catalyst plans
a whole job at once and nothing is collected on the Spark driver.
"""

__version__ = "0.1.0"
