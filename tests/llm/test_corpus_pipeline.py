import random

import pandas as pd

import corpus_pipeline
from tests.llm.corpora import generate_prose


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    lines = [generate_prose(rng, 100).replace("\n", " ") for _ in range(8)]
    question = " ".join(lines[7].split()[:14])
    texts = {
        1: f"Subscribe to our newsletter today, 2023\n{lines[0]}",
        2: f"Subscribe to our newsletter today, 2024\n{lines[1]}",
        3: lines[2],
        4: f"{lines[2]} and a new ending",
        5: lines[0],
        6: "far too short",
        7: "again and " * 40,
        8: f"{lines[3]} {question.replace('ka', 'KA')}",
        9: None,
        10: lines[4],
    }
    corpus = pd.DataFrame(
        {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "lang": "xx",
            "source": "web",
        }
    )
    corpus["source"] = [
        "web" if doc_id not in (6, 7, 9) else "junk" for doc_id in texts
    ]
    corpus.assign(n_chars=[len(text or "") for text in texts.values()]).to_parquet(
        tmp_path / "documents.parquet"
    )
    pd.DataFrame({"item_id": [1], "text": [question]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )

    result = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert dict(zip(result.doc_id, result.text)) == {
        1: texts[1],
        2: lines[1],
        3: lines[2],
        10: lines[4],
    }
    assert (result.n_chars == result.text.str.len()).all()
    assert sorted(result["copy"]) == [1, 1, 1, 1, 2, 2]
