"""Structured Streaming versions of screening, logging and the daily summary.

Every query is checkpointed: stopped and restarted from its checkpoint folder,
it neither loses nor repeats a message. None uses a watermark, because late
deliveries must still count; state that grows without bound (the set of seen
``msg_id`` values) lives in the RocksDB state store, which keeps it on local
disk and in the checkpoint rather than in memory.
"""

import sys

from pyspark import cloudpickle

# Before the first batch Spark reads a stateful processor in a Python process on the driver that
# does not see files added with ``addPyFile`` or ``--py-files``. Processors therefore carry their code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
