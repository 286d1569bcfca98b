"""Generic DataFrame operators with no product or video logic.

All are designed for skewed data, where a single key may account for a large share of the rows: none of them
processes an entire group in a single task.
"""
