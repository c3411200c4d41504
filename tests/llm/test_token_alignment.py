"""Alignment of two tokenizers against a plain walk over the tokens of whole texts."""

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest

from watchmetrics.llm import token_alignment
from watchmetrics.llm.queries import aligned_tokens

# Made-up texts with odd spaces, scripts, signs and strings of special tokens.
TEXTS = [
    None, "", " ", "a", "the old house by the river", "the old house by the river", "  two  spaces\n and a line ",
    "naïve café\tTab\r\n中文没有空格的句子。日本語", "<|endoftext|> and <s> are plain", "a▁b is not spelled", "x\u0000y   z　",
    "1234567890123 +49-30-1234 https://example.org/a?b=c", "ab" * 3000, "🙂🙃 👩‍👩‍👧 é é", "don't we'll it's 'tis", "=" * 70 + "\n\n\n",
]


def expected(texts, folder):
    import sentencepiece
    from tokenizers import Tokenizer

    from watchmetrics.llm.bpe import byte_letters

    a_side, letters = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), byte_letters()
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def spelled(piece):
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    documents, linked_in = [], Counter()
    for text in texts:
        text, groups = text or "", []
        a = [(i, bytes(letters[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, spelled(b_side.id_to_piece(i))) for i in b_side.encode(text)]
        if text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            group, at_a, at_b = ([], []), 0, 0
            while a or b:
                side = at_a > at_b
                token, data = (b if side else a).pop(0)
                group[side].append(token)
                at_a, at_b = (at_a, at_b + len(data)) if side else (at_a + len(data), at_b)
                if at_a == at_b:
                    groups.append(group)
                    group = ([], [])
        links = [(x, y) for ga, gb in groups for x in ga for y in gb]
        linked_in.update(set(links))
        documents.append((groups, links))
    most = defaultdict(int)
    for (x, _), n in linked_in.items():
        most[x] = max(most[x], n)
    return [(sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
             sum(linked_in[k] == most[k[0]] for k in links), sum(linked_in[k] for k in links),
             sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode()).hexdigest() if groups else "")
            for groups, links in documents]


@pytest.mark.parametrize("common_pairs", [1_000_000, 5, 1])
def test_groups_and_links_equal_a_plain_walk(spark, common_pairs):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(i % 14, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string")
    ranks, model = (Path(folder, n).read_bytes() for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    found = token_alignment.align_documents(docs, ranks, model, common_pairs=common_pairs)
    assert Counter(map(tuple, found.collect())) == Counter(
        (i % 14, *row) for i, row in enumerate(expected(TEXTS, folder)))


def test_query_returns_its_columns_and_accepts_an_empty_table(spark, workdir):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{workdir}/documents.parquet")
    found = aligned_tokens(spark, workdir)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert found.collect() == []


def test_memory_does_not_grow_with_the_texts_of_a_batch():
    folder, rng = Path(os.environ["TOKENIZER_DIR"]), random.Random(6)
    aligner = token_alignment.Aligner((folder / "byte_bpe_50k.tiktoken").read_bytes(), (folder / "piece_bpe_32k.model").read_bytes())
    texts = [" ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 99_999)}" for _ in range(1_500)) for _ in range(200)]
    peaks = []
    for batch in (texts[:100], texts):  # about 1 and 2 MB
        tracemalloc.start()
        for block in token_alignment.blocks(pa.array(batch)):
            aligner.align(block)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]
