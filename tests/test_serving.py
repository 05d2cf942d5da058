"""Tests for registering a small boosted model and serving it on every channel."""

from dataclasses import replace

import pytest
from threadmood.models.vocabulary import Vocabulary
from threadmood.operators.normalising import Lexicon
from threadmood.plans.features import adopt_suggested_lemmas


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("serving")


def test_adopting_lemmas_creates_lexicon_version_with_own_vocabulary(
    spark, tiny_data, tmp_path
):
    def get_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    comparison_df = adopt_suggested_lemmas(spark, tiny_data, str(tmp_path))
    assert not comparison_df.filter("n_misread > 0").isEmpty()
    mtimes_before = get_mtimes()
    adopt_suggested_lemmas(spark, tiny_data, str(tmp_path))
    assert get_mtimes() == mtimes_before
    old_dir, new_dir = sorted(tmp_path.glob("lexicons/version=*"))
    with pytest.raises(ValueError, match="another lexicon"):
        Vocabulary.load(
            spark, f"{old_dir}/vocabulary.parquet", Lexicon.read(spark, str(new_dir))
        )
