"""End-to-end jobs: read the tables of a data folder, run operators, write outputs.

Every ``run_*`` function takes a Spark session and the folder holding the
input tables, writes whatever the job stores below a fresh folder of the
shared checkpoint location, and returns the job's result as a DataFrame.
"""
