"""Generic DataFrame operators, independent of any particular table.

Arguments named ``by``, ``on`` or ``key`` are column names; a ``value`` is a column or its name.
Temporary columns are prefixed with an underscore.
"""
