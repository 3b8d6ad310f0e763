"""End-to-end jobs. Each takes a SparkSession and the folder holding the input tables
(one Parquet file or folder per table) and returns its result as a DataFrame; jobs that
persist tables write them under a fresh folder of the session's shared checkpoint folder
unless an output folder is given."""
