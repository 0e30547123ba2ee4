"""Token alignment against a plain byte-by-byte version."""

import hashlib
import os

from pyspark.sql import functions as F

from conftest import sentence
from twinseek.llm import jobs, tokenmap
from twinseek.llm.packing import pack, unpack


def plain(texts):
    """Figures per text, from the byte ranges of the tokens of both public libraries."""
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, tokenmap.PIECE_FILE))
    whole_bytes = tokenmap.aligner().left
    out, counts = [], {}
    for text in texts:
        a, b = (left.encode(" " + text, add_special_tokens=False).ids, right.encode(text)) if text else ([], [])
        sides = [[whole_bytes[i] for i in a],
                 [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in map(right.id_to_piece, b)]]
        assert not a or ByteLevel().decode([left.id_to_token(i) for i in a]) == " " + text
        if text and b"".join(sides[1]) != (" " + text).encode():
            a, b, sides = [], [], [[], []]
        ends = [[sum(map(len, s[:i + 1])) for i in range(len(s))] for s in sides]
        links, shared = [], sorted(set(ends[0]) & set(ends[1]))
        for i, p in enumerate(a):
            for j, q in enumerate(b):
                if ends[0][i] - len(sides[0][i]) < ends[1][j] and ends[1][j] - len(sides[1][j]) < ends[0][i]:
                    links.append((p, q))
        groups, last = [], 0
        for end in shared:
            groups.append("|".join(",".join(str(t) for t, e in zip(ids, ee) if last < e <= end) for ids, ee in zip((a, b), ends)))
            last = end
        for pair in set(links):
            counts[pair] = counts.get(pair, 0) + 1
        out.append((a, b, groups, links))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    return [(len(a), len(b), len(groups), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for a, b, groups, links in out]


TEXTS = [None, "", " ", "  two  spaces \n\n and\ttabs ", "naïve café 中文 🎉 ½", "already ▁ marked", "a<|endoftext|>b <s>", "x" * 300, "the the the",
         "don't 12345 stop--here", "\x00 \x1c end", sentence(1), sentence(2), sentence(2), sentence(3).upper()]


def test_alignment_equals_plain_version(spark, tmp_path):
    rows = [(i // 2, t, "clash") for i, t in enumerate(TEXTS)]  # every id occurs twice
    spark.createDataFrame(rows, "doc_id bigint, text string, groups string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.aligned_documents(spark, str(tmp_path)).collect()
    expected = [(i // 2, *figures) for i, figures in enumerate(plain(TEXTS))]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_empty_table_and_very_long_texts(spark, tmp_path):
    texts = [(1, "ab" * 100_000), (2, sentence(4, 20_000)), (None, "x y")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    assert tokenmap.rate_links(tokenmap.align_texts(docs.where("false"))).count() == 0
    found = {r["doc_id"]: r for r in tokenmap.rate_links(tokenmap.align_texts(docs, keep=["doc_id"])).collect()}
    assert found[1]["n_links"] >= found[1]["n_left"] and found[2]["n_groups"] >= 20_000 and found[None]["n_groups"] == 2


def test_token_map_names_the_best_counterpart(spark):
    docs = spark.createDataFrame([("the cat",), ("the dog",), ("the",)], "text string")
    found = tokenmap.token_map(tokenmap.align_texts(docs))
    the = tokenmap.aligner().encode_left(" the")[0]
    best = found.where((F.col("left_id") == the) & F.col("best")).collect()
    assert [(r["documents"], tokenmap.aligner().right[r["right_id"]]) for r in best] == [(3, b" the")]


def test_packed_numbers_come_back():
    import numpy as np
    for values in ([], [0, 255], [-1, 127], [-5, 70_000], [1 << 40]):
        assert unpack(pack(np.array(values, np.int64))).tolist() == values
