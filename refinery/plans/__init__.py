"""Composite plans.

* ``property_sales`` cleans raw property-sale records into silver and tags every rejected row.
* ``layers`` stores bronze, silver and gold and runs them in order or one layer at a time.
* ``quality`` reports on rejected rows and prices.
"""
