"""DataFrame-to-DataFrame building blocks.

``profile``, ``missing``, ``outliers``, ``quantiles``, ``distributions``, ``correlation``,
``labels``, ``joins``, ``rollups``, ``features``, ``sampling``, ``modeling`` and
``evaluation``. Statistics whose size depends only on the number of columns and classes
are collected and applied as literals; everything data-sized stays on the executors.
"""
