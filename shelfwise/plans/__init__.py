"""Whole jobs over a folder of the site's tables.

Each public function takes ``(spark, root)`` - ``root`` being the folder that
holds one parquet dataset per table - plus keyword parameters, and returns a
lazy DataFrame (jobs that must write do so and return what they wrote, read
back). Where a job's result can be stated in SQL, the SQL sits beside it as a
module constant named ``<JOB>_SQL``; it reads views named after the tables and
serves as an independent statement of the result for tests.
"""
