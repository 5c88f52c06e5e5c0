"""Test the Kneser-Ney language model against an in-memory reference implementation of the textbook formulas."""

from collections import Counter, defaultdict
from math import log10
from random import Random

import pytest

from mailwake.llm import kneser_ney
from mailwake.llm.support import hash_arrays
from tests.builders import values
from tests.llm.corpus import make_documents, table, add_conflicting_columns

START, END = object(), object()


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for ngram_order in range(order - 1, 0, -1):
            self.counts[ngram_order] = Counter(
                ngram[1:] for ngram in self.counts[ngram_order + 1]
            )
        self.followers = defaultdict(list)
        self.discounts = {}
        for ngram_order, counts in self.counts.items():
            for ngram, count in counts.items():
                self.followers[ngram[:-1]].append(count)
            n = Counter(counts.values())
            estimated = [0]
            if all(n[k] for k in (1, 2, 3, 4)):
                estimated = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[ngram_order] = [
                0,
                *(estimated if min(estimated) > 0 else kneser_ney.FALLBACK_DISCOUNTS),
            ]

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (
            [START] * (self.order - 1) + (text or "").encode().lower().split() + [END]
        )
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.chance(ngram[1:])
        successor_counts = self.followers.get(ngram[:-1])
        if not successor_counts:
            return lower_order_prob
        count = self.counts[len(ngram)][ngram]
        discounts = self.discounts[len(ngram)]
        discounted_mass = sum(
            discounts[min(successor_count, 3)] for successor_count in successor_counts
        )
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(successor_counts)

    def score(self, text: str | None) -> float:
        return sum(log10(self.chance(ngram)) for ngram in self.ngrams(text))


def make_markov_texts(seed: int, count: int) -> list[str]:
    """Generate texts from a Markov chain in which each word is largely determined by the previous one."""
    random, texts = Random(seed), []
    for _ in range(count):
        state, words = 0, []
        for _ in range(random.randrange(60)):
            state = (7 * state + int(random.paretovariate(1))) % 300
            words.append(random.choice(["w", "W", "w", "É"]) + str(state))
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_after_save_and_load(spark, tmp_path, order):
    train_texts = [
        *make_markov_texts(1, 200),
        None,
        "",
        "</s> <s>\t<unk>",
        "same text",
        "same text",
    ]
    eval_texts = [
        *train_texts[::9],
        *train_texts[-5:],
        *make_markov_texts(2, 30),
        "never seen before",
        "é1 É1",
    ]
    kneser_ney.train(make_documents(spark, train_texts), str(tmp_path), order)
    model = kneser_ney.KneserNeyModel.load(spark, str(tmp_path))
    reference_model = ReferenceModel(train_texts, order)
    assert model.discounts[-1] == pytest.approx(reference_model.discounts[order][1:])
    assert tuple(model.discounts[-1]) != kneser_ney.FALLBACK_DISCOUNTS
    assert values(
        kneser_ney.score(make_documents(spark, eval_texts), model), "doc_id", "score"
    ) == [
        (doc_id, pytest.approx(reference_model.score(text)))
        for doc_id, text in enumerate(eval_texts)
    ]


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel(make_markov_texts(1, 50), 3)
    tokens = [token for (token,) in model.counts[1]] + [b"unknown"]
    for context in [
        (START, START),
        (START, b"w1"),
        (b"w1", b"w8"),
        (b"odd", b"w8"),
        (b"odd", b"odder"),
    ]:
        assert sum(
            model.chance((*context, token)) for token in tokens
        ) == pytest.approx(1)


def test_held_out_text_scores_above_unigram_baseline_and_reversed_text(spark, tmp_path):
    model = kneser_ney.train(
        make_documents(spark, make_markov_texts(3, 2000)), str(tmp_path)
    )
    text = " ".join(make_markov_texts(4, 20))
    docs_df = make_documents(spark, [text, " ".join(reversed(text.split()))])
    (_, forward_score, unigram_score), (_, reversed_score, _) = values(
        kneser_ney.score(docs_df, model), "doc_id", "score", "unigram_score"
    )
    assert forward_score > 0.8 * unigram_score > reversed_score


def test_scoring_uses_executor_local_copies_when_storage_is_not_mounted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hash_arrays, "is_mounted", lambda _: False)
    texts = make_markov_texts(5, 40)
    docs_df = make_documents(spark, texts)
    reference_model = ReferenceModel(texts, 3)
    scored_df = kneser_ney.score(docs_df, kneser_ney.train(docs_df, str(tmp_path)))
    expected = [
        (doc_id, pytest.approx(reference_model.score(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert values(scored_df, "doc_id", "score") == expected
    for shard in tmp_path.rglob("shard-*"):
        shard.write_text("ruined on purpose, so that opening it again fails the test")
    assert values(scored_df, "doc_id", "score") == expected


def test_scores_all_edge_case_rows(spark, tmp_path):
    rows = [(None, None), (1, " \n"), (1, " \n"), (2, "over and " * 200_000)]
    edge_case_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows),
        "score",
        "n_tokens",
        "token",
        "part",
    )
    scored_df = kneser_ney.score(
        edge_case_df, kneser_ney.train(edge_case_df, str(tmp_path))
    )
    assert values(scored_df, "doc_id", "n_tokens", "n_known", "token") == [
        *[(doc_id, 1, 1, "clash") for doc_id in (None, 1, 1)],
        (2, 400_001, 400_001, "clash"),
    ]
    assert min(values(scored_df, "perplexity")) == pytest.approx(1, abs=0.001)
    with pytest.raises(FileExistsError):
        kneser_ney.train(edge_case_df, str(tmp_path))


def test_model_trained_on_empty_input_has_no_known_tokens(spark, tmp_path):
    model = kneser_ney.train(make_documents(spark, []), str(tmp_path))
    assert values(
        kneser_ney.score(make_documents(spark, ["a b"]), model),
        "n_tokens",
        "n_known",
        "score",
    ) == [(3, 0, 0)]
    assert kneser_ney.score(make_documents(spark, []), model).isEmpty()
