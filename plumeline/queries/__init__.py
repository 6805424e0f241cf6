"""Every job and analysis, exposed as a function of ``(spark, data_dir)`` over a folder of input tables.

``data_dir`` is read-only. Queries that write data use a new store in the cluster's shared folder, unless
they accept a ``store`` argument and one is passed. They return the result read back from that store.
"""
