"""Business reports over weekly sales.

Each report is a function of DataFrames. Pass either the enriched table alone or raw sales with the
``features`` and ``stores`` that the report accepts; the result is the same. Unless a report states
otherwise, all sales rows are included, even duplicates and returns; sums and means ignore null amounts;
store types are matched exactly, with null as a separate type; and halves round away from zero.
"""
