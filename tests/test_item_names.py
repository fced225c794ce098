from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from tests.support import row_multiset, select
from tillboard import audits


def reference_normalize_name(name: str) -> str:
    return re.sub("[ \t\r\n]+", " ", unicodedata.normalize("NFKC", name).lower()).strip(
        " "
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_name_variants_match_brute_force(spark, request, tables):
    source = request.getfixturevalue(tables)
    name_counts_by_sku = defaultdict(Counter)
    for sku, name in select(source, "SELECT l3_item_code, item_name FROM sku_lines"):
        if sku is not None and name is not None:
            name_counts_by_sku[sku][name] += 1
    expected = []
    for sku, counts in name_counts_by_sku.items():
        canonical_name = min(counts, key=lambda name: (-counts[name], name))
        if len(counts) > 1:
            expected += [
                (
                    sku,
                    variant,
                    counts[variant],
                    canonical_name,
                    reference_normalize_name(variant)
                    == reference_normalize_name(canonical_name),
                )
                for variant in counts
            ]
    assert row_multiset(audits.item_name_variants(spark, source)) == row_multiset(
        expected
    )
