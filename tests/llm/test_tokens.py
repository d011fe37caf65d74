"""Token files, counts and the word lexicon against the tokenizers library on whole texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import AddedToken, Tokenizer

from ledgerlight.llm import token_counts, token_files, word_lexicon
from ledgerlight.llm.word_encoding import SpacedEncoder, encode_words, load_tokenizer, split_parts, splitter


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is not None, r[0] or 0))


def library_ids(path, docs):
    tokenizer = Tokenizer.from_file(path)
    return sorted(((r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))


def test_counts_of_prefixes(odd_docs, no_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    table = token_counts.prefix_token_counts(odd_docs, path)
    got = rows_of(table.select("doc_id", token_counts.total_tokens()))
    assert got == [(i, len(ids)) for i, ids in library_ids(path, odd_docs)]
    tokenizer = Tokenizer.from_file(path)
    text = "the cat sat on the mat and the cat sat on the mat again today"
    counts = table.where("doc_id = 5").first().prefix_tokens
    assert counts == [len(tokenizer.encode(" ".join(text.split()[:n]), add_special_tokens=False).ids) for n in range(len(text.split()) + 1)]
    assert table.where("doc_id = 5").select(token_counts.words_within(4)).first()[0] == 4
    assert token_counts.prefix_token_counts(no_docs, path).count() == 0


def test_lexicon_round_trip(odd_docs, no_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    got = rows_of(word_lexicon.round_trip(odd_docs, path).select("doc_id", "ids", "text"))
    want = [(i, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)) for i, ids in library_ids(path, odd_docs)]
    assert [(a, bytes(b), c) for a, b, c in got] == want
    alone = word_lexicon.decode_documents(word_lexicon.encode_documents(odd_docs, path, word_lexicon.build_lexicon(odd_docs, path)), path)
    assert rows_of(alone.select("doc_id", "ids", "text")) == got
    assert word_lexicon.round_trip(no_docs, path).count() == 0


def test_automaton_finds_its_words_and_shares_suffixes(tmp_path):
    import pyarrow as pa

    entries = {w: [i, i + 1] for i, w in enumerate([b"taking", b"making", b"make", b"m", b"walking", "é".encode()])}
    row = word_lexicon.compile_lexicon(entries)
    with pa.OSFile(str(tmp_path / "w.arrow"), "wb") as out, pa.ipc.new_file(out, row.schema) as writer:
        writer.write(row)
    lexicon = word_lexicon.Lexicon(str(tmp_path / "w.arrow"))
    words = [*entries, b"", b"mak", b"makings", b"zebra"]
    found = lexicon.positions(words)
    assert [np.frombuffer(lexicon.tokens(p), "<u4").tolist() for p in found[:6]] == list(entries.values())
    assert found[6:].tolist() == [-1] * 4
    assert len(lexicon.finals) < len({w[:n] for w in entries for n in range(len(w) + 1)})


def test_token_files_hold_all_documents_in_order(odd_docs, no_docs, tokenizer_dir, tmp_path):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    files = token_files.write_token_files(odd_docs, str(tmp_path / "t"), path)
    got = sorted((tuple(r) for r in token_files.read_documents(files).collect()), key=lambda r: r[1])
    want = [(i, [*ids, 0]) for i, ids in library_ids(path, odd_docs)]
    assert [(r[0], np.frombuffer(r[3], "<u4").tolist()) for r in got] == want
    assert [r[1] for r in got] == np.cumsum([0, *(len(ids) for _, ids in want)])[:-1].tolist()
    ids, mask = token_files.read_sequence(files.first().file, 1)
    flat = [t for _, ids_ in want for t in ids_]
    assert ids[mask].tolist() == flat[token_files.SEQUENCE : 2 * token_files.SEQUENCE]
    assert token_files.write_token_files(no_docs, str(tmp_path / "none"), path).count() == 0


@pytest.mark.parametrize("text", ["a  b", " a", "a ", "a \n b", "\n", "a\u00a0 b", "<|endoftext|>  x", "é è", "a b  c d"])
def test_pieces_encode_like_the_whole(text, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    ids = np.frombuffer(SpacedEncoder(path).encode([text])[0], np.uint16).tolist()
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_new_words_are_encoded_together(tokenizer_dir, tmp_path):
    """Made-up words, among them special strings, also of a vocabulary where these take the space before them."""
    path, own = f"{tokenizer_dir}/byte_bpe_50k.json", str(tmp_path / "own.json")
    changed = Tokenizer.from_file(path)
    changed.add_special_tokens([AddedToken("<mark>", lstrip=True)])
    changed.save(own)
    words = [f"w{i}{end}" for i in range(3000) for end in ("", ".\nNext", "é!", "<|endoftext|>")]
    for file, text in [(path, " ".join(words)), (own, " ".join([*words, "<mark>", "after"]))]:
        encoder, asked = SpacedEncoder(file), []
        library = encoder._ids
        encoder._ids = lambda pieces: asked.append(len(pieces)) or library(pieces)
        ids = np.frombuffer(encoder.encode([text])[0], np.uint16).tolist()
        assert ids == Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids
        assert file == own or sum(asked) < 20


def test_word_parts_encode_like_whole_texts(tokenizer_dir):
    """Made-up texts of every kind of border: letters, punctuation, digits, marks, white space and special strings."""
    rng = random.Random(1)
    pieces = ["a", "B", "é", ".", ",", '"', "(", " ", "  ", "\n", "5", "'s", "'", "<|endoftext|>", "<", "e\u0301", "\u0301", "word", "中", "²"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 12))) for _ in range(20_000)]
    tokenizer = load_tokenizer(f"{tokenizer_dir}/word_bpe_49k.json")
    split = [splitter(tokenizer)(t) for t in texts]
    different = list(set().union(*split))
    ids = dict(zip(different, encode_words(tokenizer, different)))
    assert splitter(tokenizer) is split_parts
    for text, parts, whole in zip(texts, split, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
        assert [i for p in parts for i in ids[p]] == whole.ids, text
