"""Text normalization for comparing item names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column | str) -> Column:
    """Normalize a name's character width (NFKC), case and whitespace.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF. Apply this to
    distinct names, not to order lines.
    """

    @F.pandas_udf("string")
    def nfkc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKC")

    return F.trim(F.regexp_replace(F.lower(nfkc(name)), "[ \t\r\n]+", " "))
