"""Functions of the corpus operators, cached ones included, must load where the package isn't installed."""

from __future__ import annotations

import pytest

from bursar.llm import exact_duplicates, language, pieces, repeats, shingles, vectors
from tests.test_shipping import load_elsewhere


@pytest.mark.parametrize("function", [exact_duplicates.fingerprint, language.ranked_grams, pieces.encode_texts, shingles.scramble,
                                      repeats.find_runs, vectors.buckets])
def test_functions_load_without_the_package(function, tmp_path):
    load_elsewhere(function, tmp_path)
