"""Tests for toxicity scoring and deobfuscation. The insults and their obfuscated forms are synthetic."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from playtally.llm import plans
from playtally.llm.deobfuscation import deobfuscate
from playtally.llm.toxicity import ToxicityModel
from tests.helpers import assert_rows, frame, collect_rows
from tests.llm.helpers import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["idiot", "stupid", "loser", "fool"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "(10$3R!)": "(loser!)",
    "$tup!d,": "stupid,",
    "i d i o t.": "idiot.",
    "l o s e r !": "loser !",
    "s.t.u.p.i.d": "stupid",
    "id​iot": "idiot",
    "stuuuuupiiid": "stupid",
    "fooooool": "fool",
    "l 0 0 0 s 3 r": "loser",
    "f o o l i d i o t": "fool idiot",
}


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(1)
    toxic_flags = [n % 4 == 0 for n in range(400)]
    texts = [
        " ".join(
            [
                generate_text(rng, 40),
                *rng.sample(INSULTS, is_toxic),
                generate_text(rng, 9),
            ]
        )
        for is_toxic in toxic_flags
    ]
    labels = [
        *enumerate(map(int, toxic_flags)),
        (None, 1),
        (1, None),
        (0, 0),
        (777, 1),
        (9000, 0),
        (-1, 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()]),
        "toxic",
        "restored",
    )
    return ToxicityModel.fit(
        docs, with_conflicting_columns(frame(spark, labels, LABEL_SCHEMA), "text")
    )


def test_deobfuscate_restores_obfuscated_words_and_preserves_other_text(spark, model):
    unchanged_texts = [
        "in 2024, 1000 cost $5.",
        "bake!! rase?",
        "1 2 3 4",
        "! " * 50_000 + "?",
        "",
        "漢字 😀",
    ]
    restored = deobfuscate(
        documents(spark, [*OBFUSCATIONS, *unchanged_texts, None]), model.characters
    )
    assert [text for _, text in sorted(collect_rows(restored))] == [
        *OBFUSCATIONS.values(),
        *unchanged_texts,
        "",
    ]


def test_detects_obfuscated_insult_in_long_text(spark, model):
    clean = generate_text(random.Random(2), 3000)
    scores = dict(
        collect_rows(
            model.score(
                documents(spark, [clean, *(f"{clean} {word}" for word in OBFUSCATIONS)])
            )
        )
    )
    assert scores.pop(0) < 0.1 and min(scores.values()) > 0.9


def test_fit_learns_weak_feature_among_many_stronger_features(spark):
    rng = random.Random(3)
    topic = " ".join("".join(rng.choices("bcdghjkmnpqrvwxz", k=12)) for _ in range(20))
    # Topic features rank highest, but only the insults separate toxic from non-toxic texts within the topic.
    example_specs = [
        (f"{topic} idiot", 1, 60),
        (f"{topic} loser", 1, 10),
        (f"{topic} table", 0, 10),
        ("plain text", 0, 300),
    ]
    texts, labels = zip(
        *((text, label) for text, label, count in example_specs for _ in range(count))
    )
    model = ToxicityModel.fit(
        documents(spark, texts), frame(spark, list(enumerate(labels)), LABEL_SCHEMA)
    )
    scores = dict(
        collect_rows(
            model.score(documents(spark, [text for text, *_ in example_specs]))
        )
    )
    assert min(scores[0], scores[1]) > 0.9 and max(scores[2], scores[3]) < 0.1


def test_edge_case_rows_get_low_scores(spark, model):
    scores = model.score(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert_rows(
        scores.select("doc_id", F.col("score").between(0, 0.1)),
        [(doc_id, True) for doc_id, _ in make_edge_case_rows()],
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_empty_training_set_gives_neutral_scores(spark):
    model = ToxicityModel.fit(documents(spark, []), frame(spark, [], LABEL_SCHEMA))
    assert_rows(model.score(documents(spark, ["1d10t", None])), [(0, 0.5), (1, 0.5)])


def test_precision_and_recall_on_held_out_labels(spark, data_root):
    scores = plans.toxicity_scores(spark, data_root / "sf0.1")
    labelled = scores.join(plans.table(spark, data_root / "sf0.1", "labels"), "doc_id")
    rows = collect_rows(labelled, "doc_id", "held_out", "toxic", "predicted")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in rows
    )
    outcomes = [
        (toxic, predicted) for _, held_out, toxic, predicted in rows if held_out
    ]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert true_pos >= 0.9 * (true_pos + false_neg) and true_pos >= 0.9 * (
        true_pos + false_pos
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    folder = data_root / "sf0.001"
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped = F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    plans.table(spark, folder, "labels").withColumn("toxic", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    assert_rows(
        plans.toxicity_scores(spark, tmp_path), plans.toxicity_scores(spark, folder)
    )
