"""Generic DataFrame operators, independent of the retail domain.

All are designed for skewed inputs, where one key or one duplicated row may be a third of the data.
"""
