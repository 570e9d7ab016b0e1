"""Reports on customer behavior, product performance and sales trends.

Sales lines come from silver sales or the sales fact; revenue is the sum of their repaired ``amount``.
Customer and product inputs are the dimension tables, or just the columns that a report uses.
"""
