"""Where data comes from and goes to.

* ``csv_lines`` parses landed CSV files held as lines, binding cells by each file's header.
* ``files`` reads and writes CSV and Parquet, plain and partitioned, always replacing the target.
* ``serving`` declares and loads serving tables in Spark's catalog or a database over JDBC.
* ``object_store`` carries S3-compatible storage settings with each read and write.
"""
