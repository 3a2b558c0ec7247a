"""Text corpus preparation for language-model training.

* Filtering: ``quality``, ``toxicity``, ``url_filters``, ``decontamination``.
* Redaction and deduplication: ``secret_scan``, ``jaccard_join``.
* Profiling: ``language``, ``token_counts``.
* Storage and sampling: ``warc``, ``mixing``.

``queries`` applies each operator to a directory of tables. Nothing else in the library depends on this package.

Operators that add columns overwrite input columns of the same name and preserve the rest. Unless documented
otherwise, null text is treated as empty, and words are delimited by ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
