"""Text preprocessing for LLM training: filtering, deduplication, scoring and tokenization.

Every operator reads ``doc_id`` (an integer) and ``text`` and ignores other columns, regardless of
name. Null text is treated as empty, text is never truncated, and empty input produces empty output.
Per-document operators return one row per input row, so null and duplicate ids pass through.
Operators that compare documents handle ids as :func:`holdfast.llm.corpus.deduplicate_by_id` does.

Task code is pickled by value, so executors need NumPy, pandas and PyArrow but do not need this
package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
