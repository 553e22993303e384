"""DataFrame operators.

* ``clean`` repairs and types text columns (whitespace, decimal commas, digits, flags, storeys, casts).
* ``rules`` names boolean conditions and turns them into filters, violation lists, failure counts
  and the first failing rule of each row.
* ``derive`` adds ages, positive flags and bands.
* ``profile`` computes per-column and per-value profiles in one pass.
* ``audit`` lists the rows or cells that break a check.
"""
