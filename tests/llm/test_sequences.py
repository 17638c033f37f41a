"""Byte-level BPE, shared beginnings and collocations against plain versions of them, and safety on awkward texts."""

import base64
import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from switchboard.llm import byte_pairs, collocations, exact_dedup, lengths, pages, prefix_trie, secrets, words

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), byte_pairs.RANKS)
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return byte_pairs.BytePairs(RANKS), tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \n\t''srtevlmdaZ1é.,日  ́🙂"), st.text()), max_size=5))
def test_ids_equal_those_of_the_library(library, some):
    ids, offsets = library[0].encode(pa.array(some, pa.string()))
    places = library[0].places(ids, offsets)
    for i, text in enumerate(some):
        own = ids[offsets[i]:offsets[i + 1]].tolist()
        assert own == library[1].encode_ordinary(text or "")
        raw = (text or "").encode()
        assert library[0].decode(own) == raw
        starts = places[offsets[i]:offsets[i + 1]].tolist()
        assert [raw[a:b] for a, b in zip(starts, [*starts[1:], len(raw)])] == [library[0].tokens[k] for k in own]


def test_long_pieces_are_merged_alike(library):
    pick = random.Random(3)
    some = ["a" * 3000 + "bcd" * 500, "".join(pick.choices("abcdefgh", k=20_000)), " " * 3000, "-" * 999]
    ids, offsets = library[0].encode(pa.array(some))
    assert [ids[offsets[i]:offsets[i + 1]].tolist() for i in range(4)] == [library[1].encode_ordinary(t) for t in some]


def test_rows_keep_their_keys_and_texts_their_bytes(spark, corpus, texts):
    encoded = byte_pairs.encode(corpus.unionByName(corpus), RANKS)
    rows = byte_pairs.decode(encoded, RANKS).collect()
    assert Counter(r.doc_id for r in rows) == Counter([*texts, *texts])
    assert all(bytes(r.decoded) == texts[r.doc_id].encode() for r in rows)


def plain_trie(told):
    members, children, leaves, saved, ends = defaultdict(list), Counter(), Counter(), Counter(), defaultdict(list)
    for key, turns in told:
        ends[turns].append(key)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(key)
    children.update(p[:-1] for p in members if p)
    for p, own in members.items():
        for d in range(len(p) + 1):
            saved[p[:d]] += (len(own) - 1) * len(p[-1][1]) if p else 0
            leaves[p[:d]] += not children[p]
    return Counter((min(own), len(p), min(members[p[:-1]]) if p else None, len(own), children[p], leaves[p], saved[p],
                    hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, own in members.items())


def test_shared_beginnings_equal_a_plain_trie(spark):
    pick = random.Random(5)
    turns = [("user", "hi"), ("user", "hello é"), ("assistant", ""), ("", "hi")]     # chat turns made up for the test
    told = [(k * 70_000, tuple(pick.choices(turns, k=pick.choice((0, 1, 2, 3, 9))))) for k in range(400)]
    told += [(10**7 + k, (turns[0],) * 40) for k in range(300)]                       # many equal conversations
    pick.shuffle(told)
    shape = "conv_id long, turns array<struct<role: string, text: string>>, path string"
    rows = [(k, [(r or None, t or None) for r, t in own] or None, "clash") for k, own in told] + [(None, [turns[0]], "no key")]
    frame = spark.createDataFrame(rows, shape).repartition(5)
    want = plain_trie(told)
    assert Counter(map(tuple, prefix_trie.shared_prefixes(frame).collect())) == want
    assert prefix_trie.shared_prefixes(frame.limit(0)).isEmpty()


def test_the_trie_finds_where_conversations_leave_it():
    pick = random.Random(8)
    trie, told = prefix_trie.PrefixTrie(), []
    for key in range(2000):
        path = [bytes([0])]
        for _ in range(pick.randrange(20)):
            path.append(path[-1] + bytes([pick.randrange(2)]))
        told.append((key, tuple(path)))
        trie.insert(path, [1] * len(path), [key])
    count = Counter(p for _, path in told for p in path)
    assert {row[0]: row[5] for row in trie.expand() if row[1]} == count


def test_collocations_equal_a_plain_count(spark):
    pick = random.Random(2)
    vocabulary = ["a", "B", "new", "York", "cié", "x-y", " "]
    texts = [None, "", ";;", "new york " * 40] + ["".join(pick.choice(vocabulary) + pick.choice((" ", "  ", "\t", ". ", "\n", " ")) for _ in range(60)) for _ in range(80)]
    rows = [(t, pick.choice(("en", "de", None, "und"))) for t in texts]
    least, top = 5, 30
    counts, total = defaultdict(Counter), Counter()
    lower = {c: c + 32 for c in range(65, 91)}
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(own)
            counts[lang or "und"].update(tuple(own[i:i + k]) for k in (1, 2, 3) for i in range(len(own) - k + 1))
    want = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        within = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * count[q]}
        best = []
        for p, a in often.items():
            if p not in within:
                score, cut = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        want += [(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(4)
    got = collocations.collocations(frame, least=least, top=top)
    assert sorted(map(tuple, got.collect())) == sorted(want) and want
    assert collocations.collocations(frame.limit(0)).isEmpty()


@pytest.mark.parametrize("form", [
    'const password: string = "{}"', 'db_password: str = "{}"', 'os.environ["DB_PASSWORD"] = "{}"', '<add key="db_password" value="{}"/>',
    'pwd = """{}"""', "pwd = f'{}'", "--passphrase={}", "<dbPassword>{}</dbPassword>", 'K = "{}"\nprivate_key = K', "don't use pwd = '{}'"])
def test_secrets_in_many_forms_of_assignment(form):
    secret = "qZ7xK2vJ9mW4pT1sR8"      # made up for the test
    text = form.format(secret)
    assert [text[a:b] for a, b in secrets.named_literals(text)] == [secret]


def test_joined_and_escaped_literals():
    text = 'pwd = "qZ7xK2vJ9" + "mW4pT1sR8"\ntoken = "qZ7x\\"K2vJ9mW4pT1"'      # made up for the test
    assert [text[a:b] for a, b in secrets.named_literals(text)] == ["qZ7xK2vJ9", "mW4pT1sR8", 'qZ7x\\"K2vJ9mW4pT1']


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["password", "API_KEY", "token", "AKIA", "ABCDEFGH12345678", "deadbeef", "0123456789abcdef", "=", ":", " ", '"', "é", "x"])).map("".join))
def test_patterned_secrets_equal_a_plain_scan(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    want = [(*m.span(), 0) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 12]
    want += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    want += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    assert [s for s in secrets.spans_of(text) if s[2] < 3] == sorted(want, key=lambda s: (s[0], s[2]))


def test_time_grows_in_proportion_to_awkward_texts():
    n = 1_000_000
    begun = time.time()
    for text in ("a" * n + " = x password", "password=" + "a" * n, 'password="' + 'a\\"' * (n // 3), "password:" * (n // 9), 'key="' * (n // 5)):
        secrets.spans_of(text)
    for page in ("<a " * (n // 3), "<!" * (n // 2), '<a b="' * (n // 6), "<div>" + "<p" * (n // 2)):
        pages.text_in(page, set(), set(), set())
    assert time.time() - begun < 60


@pytest.mark.parametrize("count", [2, 5, 50])
def test_articles_keep_the_headings_that_they_share(spark, count):
    page = ("<body><div class='top'>Our kitchen</div><article><h1>Dish {0}</h1><section><h2>Ingredients</h2><p>" + "{0} spoons of it " * 9 + "</p></section>"
            "<h2>Method</h2><p>" + "Stir {0} times " * 9 + "</p></article></body>")
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(count)]
    found = {r.page_id: r.text.split("\n\n") for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, blocks in found.items():
        assert [b for b in blocks if b != "Our kitchen"] == [f"Dish {i}", "Ingredients", " ".join([f"{i} spoons of it"] * 9), "Method", " ".join([f"Stir {i} times"] * 9)]
    assert len(found) == count


def test_long_texts_leave_no_large_tables_behind():
    words.words_of(pa.array(["x y " * 2_000_000]))
    assert sum(t.nbytes for t in words._usual_powers()) < 5 << 20


def test_a_full_filter_changes_no_result(spark, corpus, monkeypatch):
    expected = sorted(map(tuple, exact_dedup.exact_copies(corpus).collect()))
    monkeypatch.setattr(exact_dedup, "PLACES", 64)
    full = corpus.unionByName(corpus.selectExpr("doc_id + 1000 AS doc_id", "concat(doc_id, text) AS text", "source", "keep_id", "_maybe"))
    assert sorted(tuple(r) for r in exact_dedup.exact_copies(full.where("doc_id < 1000")).collect()) == expected


def test_empty_tables_give_no_rows(spark, corpus):
    none = corpus.limit(0)
    assert pages.main_text(none.selectExpr("doc_id AS page_id", "source AS url", "text AS html")).isEmpty()
    assert lengths.context_limits(lengths.length_histogram(none, os.path.join(os.environ["TOKENIZER_DIR"], lengths.VOCABULARY))).isEmpty()
    assert secrets.secrets(none).isEmpty() and byte_pairs.encode(none, RANKS).isEmpty()
