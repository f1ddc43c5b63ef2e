"""contrail: airline punctuality analytics on Spark.

Cleans raw flight legs, weather reports, airport lists and registry pages,
rebuilds aircraft leg sequences across time zones, matches departures to the
nearest weather report, profiles delays and trains delay classifiers. See
:mod:`contrail.jobs` for the named jobs and :mod:`contrail.pipeline` for the
shared tables they build.
"""
