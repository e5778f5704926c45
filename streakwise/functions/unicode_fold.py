"""Unicode folding of names, where Spark has no built-in: NFC, strip, lower."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.types import StringType
from pyspark import cloudpickle
from pyspark.sql import functions as F

# Functions of this module run in Python workers; ship their code with them
# so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_name_text(name: str | None) -> str | None:
    """NFC form, Unicode white space stripped at both ends, Unicode lower case."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().lower()


@F.pandas_udf(StringType())
def _fold_names(names: pd.Series) -> pd.Series:
    return names.map(fold_name_text, na_action="ignore")


def fold_name(c: Column) -> Column:
    """Arrow-batched fold of a name column; apply it to distinct names only."""
    return _fold_names(c)
