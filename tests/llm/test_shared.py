from collections import Counter
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from icelane.llm.shared.arrays import rebatch_by_text_size
from icelane.llm.shared.components import connected_components
from icelane.llm.shared.frames import bounded_sample
from icelane.llm.shared.prefix_sums import with_exclusive_prefix_sum
from icelane.llm.shared.tokenizer import load_encoder, resolve_tokenizer_path
from icelane.llm.shared.words import TokenizedTexts
from tests.llm.support import make_df, smallest_reachable, encode_text, split_words

FRAGMENTS = [*"  \n\t\r\x0b\x1c\x7f\x85\u00a0\u2003\u3000\u0301ab1.'éİΣ€中\U0001f9ca"]
FRAGMENTS += ["'s", "The", "<|endoftext|>", "×", "÷", "ß", ",", "!", "?", ";", "..."]
text_lists = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_full_text_encoding(name):
    encoder = load_encoder(resolve_tokenizer_path(name))

    @given(text_lists)
    @settings(max_examples=600, deadline=None, database=None, derandomize=True)
    def assert_encodings_match(batch):
        ids, offsets = encoder.encode(pa.array(batch, pa.string()), 7)
        encoded = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert encoded == [encode_text(name, text, 7) for text in batch]

    assert_encodings_match()


@given(text_lists)
@settings(deadline=None, database=None, derandomize=True)
def test_splits_words_on_ascii_whitespace_only(batch):
    batch = [text.replace("T", "t") for text in batch]
    tokenized = TokenizedTexts.of(pa.array(batch, pa.string()))
    assert tokenized.lengths.tolist() == [len(split_words(text)) for text in batch]
    assert tokenized.vocabulary.take(tokenized.codes).to_pylist() == split_words(
        " ".join(batch)
    )


def test_rebatching_preserves_texts_and_order():
    texts = ["a" * 10, None, "b" * 500, "", *["c" * 30] * 20]
    batches = list(rebatch_by_text_size([pa.record_batch({"text": texts})], 100))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert len(batches) > 5


def test_connected_components_on_path_star_and_random_graphs(spark, as_if_large):
    rng = Random(1)
    edges = list(pairwise(rng.sample(range(-20, 20), 40)))
    edges += [(500, leaf) for leaf in range(400, 480)] + [(7000, 7000)]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(50)] * 2
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual = connected_components(make_df(spark, "a long, b long", edges)).collect()
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


def test_bucketed_prefix_sum_matches_sequential_sum_per_group(spark):
    rng = Random(2)
    groups = rng.choices(["a", "a", None], k=300)
    rows = [
        (group, i // 50, i // 7, i, rng.randint(0, 9)) for i, group in enumerate(groups)
    ]
    totals, expected = Counter(), {}
    for group, _, _, i, value in rows:
        expected[i] = totals[group]
        totals[group] += value
    df = make_df(spark, "g string, coarse int, fine int, at int, v long", rows)
    result_df = with_exclusive_prefix_sum(
        df, "v", ["g"], ["coarse", "fine"], ["at"], "before"
    )
    assert dict(result_df.select("at", "before").collect()) == expected


def test_bounded_sample_is_independent_of_partitioning(spark):
    baseline, repartitioned = (
        bounded_sample(
            spark.range(5000, numPartitions=n), "id", 40, 5000, seed=3
        ).collect()
        for n in (1, 7)
    )
    assert baseline == repartitioned and len(baseline) == 40
