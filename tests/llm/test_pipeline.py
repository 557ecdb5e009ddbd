"""The chain from documents to token files keeps exactly the documents that no stage has a reason to drop."""

import random
import zlib

import numpy as np

import corpus_pipeline
from pitchside.llm import token_files
from pitchside.llm.jobs import tokenizer_path


def test_pipeline_drops_bad_copied_and_leaked_documents_only(spark, tmp_path):
    rng = random.Random(5)
    new_text = lambda n: " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(n))
    texts = {i: new_text(200) for i in range(1, 9)}
    near = texts[3].split()
    near[90] = "changed"
    question = new_text(14)
    dropped = {
        20: " ".join(near),
        21: texts[4],
        22: f"{new_text(100)} {question.upper()} {new_text(100)}",
        23: new_text(20),
        24: "the same few words again " * 60,
        25: None,
        26: "",
    }
    rows = [(i, text, "web") for i, text in (texts | dropped).items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    items = spark.createDataFrame([(1, question), (2, None)], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))

    got = sorted(tuple(r)[:4] for r in corpus_pipeline.run(spark, str(tmp_path)).collect())

    # With one source, the mix takes every document once.
    tokenizer, want, start = token_files.Tokenizer.from_file(tokenizer_path()), [], 0
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want
