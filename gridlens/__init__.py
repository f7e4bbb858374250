"""gridlens: gridded greenhouse-gas emissions analytics on Spark.

The package turns a monthly 0.1 degree emission grid into region tables
(country, admin-1, city) with distributed spatial joins, serves those tables
through declarative query operators, checks their quality against a dataset
catalog, and summarises the query service's request log in batch and
streaming form.

Layout:
    sources/    readers with declared schemas for every input table
    functions/  Column expressions shared by all jobs (labels, geo, time, ids)
    operators/  reusable DataFrame operators (spatial joins, top-k, percentiles,
                substring-index matching, year-over-year)
    plans/      the jobs themselves, one function per query, each taking
                (spark, base_path) and returning a DataFrame
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
