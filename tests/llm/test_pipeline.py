"""The whole corpus pipeline on a small made-up corpus with odd rows."""

import os
import random

import sentencepiece

import corpus_pipeline

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pipeline_keeps_masks_and_encodes(spark, tmp_path):
    r = random.Random(12)
    words = ["".join(r.choice("aeilnorst") for _ in range(r.randint(3, 9))) for _ in range(900)]
    prose = lambda n: " ".join(r.choice(words) for _ in range(n)) + "."
    key = "AKIA" + "QWERTYUIOPASDFGH"       # made up for this test
    texts = [prose(120) for _ in range(150)] + [None, "", " \n ", "word " * 400]
    copies = [texts[3]] * 6
    texts += copies + [f"{prose(100)} key {key} and password = {'abc123' * 3} {prose(60)}"]
    rows = [(i if i % 40 else None, t, "en", f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[7], rows[7]], "doc_id long, text string, lang string, source string, n_chars long") \
        .repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()

    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    decoded = {x.decoded for x in got}
    plain = lambda t: library.decode(library.encode(t or ""))
    clean = {plain(t) for t in texts[:150]}
    assert len(decoded & clean) > 60            # mixing draws no copy of some documents
    assert all(library.decode([int(i) for i in _ids(x.ids)]) == x.decoded for x in got)
    assert not any(key in t or "abc123abc123" in t for t in decoded)
    assert not decoded & {"", plain("word " * 400)}
    assert len({x.doc_id for x in got if x.decoded == plain(texts[3])}) <= 1


def _ids(packed):
    return memoryview(bytes(packed)).cast("I")
