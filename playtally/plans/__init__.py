"""Predefined plans that run the library's jobs on a directory of exported tables (see `sources.dataset`).

Each plan is a function that takes (spark, data_dir) and returns its result. Any topics and tables it needs
are created in a temporary workspace, so plans never modify existing data. If a plan's result can be expressed
in SQL, its package contains a .sql file of the same name (see `expected`).
"""
