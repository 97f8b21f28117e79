"""Token alignment against one found byte by byte with the tokenizers' own files."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

from skein.llm.token_alignment import align_tokens, token_alignment

SCHEMA = "doc_id bigint, text string, n_a string, links int"


def in_folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ends(tokens):
    end, out = 0, []
    for number, spelled in tokens:
        end += len(spelled)
        out.append((number, end))
    return out


def aligner():
    """Align one text by comparing every token's end with every other one's."""
    byte_level = Tokenizer.from_file(in_folder("byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=in_folder("piece_bpe_32k.model"))
    split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    shown = {split.pre_tokenize_str(chr(i))[0][0]: i for i in range(128)}
    for i in range(0x80, 0x800, 0x40):  # the letters that stand for lead and following bytes
        for k in range(0x40):
            written = split.pre_tokenize_str(chr(i + k))[0][0]
            shown.update(zip(written, chr(i + k).encode()))
    for i in (0x800, 0x1000, 0x2000, 0x3000, 0x4000, 0x5000, 0x6000, 0x7000, 0x8000, 0x9000, 0xA000, 0xB000, 0xC000,
              0xD000, 0xE000, 0xF000, 0x10000, 0x40000, 0x80000, 0xC0000, 0x100000):
        shown.update(zip(split.pre_tokenize_str(chr(i))[0][0], chr(i).encode()))

    def align(text):
        if not text:
            return [], [], [], ""
        a = [(i, bytes(shown[c] for c in byte_level.id_to_token(i)))
             for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
             for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
        whole = (" " + text).encode()
        if any(b"".join(s for _, s in side) != whole for side in (a, b)):
            return [], [], [], ""
        ends_a, ends_b = token_ends(a), token_ends(b)
        links = [(i, j) for i, end in ends_a for j, other in ends_b if end == other]
        cuts = sorted({end for _, end in ends_a} & {end for _, end in ends_b})
        groups = [[",".join(str(i) for i, end in side if low < end <= high) for side in (ends_a, ends_b)]
                  for low, high in zip([0, *cuts], cuts)]
        return a, b, links, ";".join("|".join(group) for group in groups)
    return align


TEXTS = ["Hello world, this is alignment.", "Straße über naïve café", "tokens▁with the mark", None, "", " ", "\n\n  two", "x",
         "<|endoftext|> and <s> are text", "日本語 текст 🙂🙂 \x00", "Hello world, this is alignment.", "internationalisation " * 40,
         "a" * 3000]


def test_matches_a_comparison_of_all_ends(spark):
    align = aligner()
    table = spark.createDataFrame([(k, t, "x", 0) for k, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    for r in align_tokens(table, in_folder("byte_bpe_50k.tiktoken"), in_folder("piece_bpe_32k.model")).collect():
        a, b, links, groups = align(TEXTS[r.doc_id])
        assert (r.n_a, r.n_b, [tuple(x) for x in r.links], r.groups) == (len(a), len(b), links, groups), TEXTS[r.doc_id]
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)


def test_counts_links_over_all_documents(spark, scratch):
    align = aligner()
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    aligned = [align(text) for text in TEXTS]
    counts = Counter(link for one in aligned for link in one[2])
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    for r in token_alignment(spark, scratch).collect():
        links, groups = aligned[r.doc_id][2:]
        assert (r.n_links, r.count_sum) == (len(links), sum(counts[x] for x in links))
        assert r.n_best == sum(counts[x] == highest[x[1]] for x in links)
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_no_documents(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert align_tokens(table, in_folder("byte_bpe_50k.tiktoken"), in_folder("piece_bpe_32k.model")).collect() == []
