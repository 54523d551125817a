"""Tables updated incrementally from streams of movements, prices and stock.

Feeds contain duplicates and rows that arrive weeks late, and no data may be lost as a result. A state
store could therefore never evict state, so streaming state is kept in partitioned tables instead, and
each micro-batch reads and writes only the parts relevant to it. Every micro-batch is idempotent, which
gives exactly-once semantics when restarting from a checkpoint.
"""
