"""The jobs' logic as DataFrame-to-DataFrame functions, each with DuckDB reference SQL beside it.

``cleaning``      raw exports into staging tables and long/wide series
``warehouse``     dimensions, facts, the warehouse build and key checks
``reports``       report views, the correlation panel and coefficients
``precipitation`` gridded and station rainfall archives
``quality``       checks of raw inputs and approximate profiles
``loading``       publishing clean datasets and loading them back
"""
