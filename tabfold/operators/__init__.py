"""Generic DataFrame operators. Column names are parameters; nothing here is specific to cards or purchases.

Key, label and category column names must be plain SQL identifiers. Many operators work on *melted* (long-format)
data: ``column_no, value`` rows, as produced by ``reshape.melt``.
"""
