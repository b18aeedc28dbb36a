"""Operators against plain versions on random rows.  All texts, credentials and addresses are made up for the tests."""

import hashlib
import random
import re

import xxhash

from sarraf.llm import decontaminate, language_id, personal_data, secret_scan, simhash, url_filter


def sha(spans):
    return hashlib.sha256(",".join(spans).encode()).hexdigest()


def _texts(pieces, n, longest, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(0, longest))) for _ in range(n)]


def test_secrets(spark):
    pieces = ["password", "API_KEY", "apikey", "toKen", "secret", "'", '"', " ", ":", "=", "abc", "Zz9", "/+_.-", "AKIA", "ABCDEFGH12345678",
              "AKIA0", "0123456789ab", "deadbeef", "F", "é", "\n", "ſ", "K", "x" * 30]
    texts = _texts(pieces, 1500, 12, 1)
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    docs = spark.createDataFrame([(i, "o", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    for r in secret_scan.summary(secret_scan.scan(docs, "doc_id", "source")).collect():
        text = texts[r.doc_id]
        found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        spans = [f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found)]
        assert r.base_sha256 == sha(spans), text
        assert set(spans) <= set(r.spans.split(",") if r.spans else [])


def _luhn(digits):
    doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))]
    return sum(doubled) % 10 == 0


def test_personal_data(spark):
    pieces = ["a", "Bo.c", "@", "@x-y", ".co", ".", "-", " ", "(", ")", "+", "1", "25", "256", "7.7", "4111111111111111", "4111 1111", "00", "é", "😀",
              "%", "_", "Ann Lee ", "555-12-3456", "\n"]
    texts = _texts(pieces, 2500, 14, 2)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and _luhn(d)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15)]
    for r in personal_data.summary(personal_data.find_personal_data(docs)).collect():
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, good in kinds for m in re.finditer(pattern, texts[r.doc_id]) if good(m[0])]
        assert r.base_sha256 == sha(spans), texts[r.doc_id]


def test_fingerprints(spark):
    texts = _texts(["a", "B", "é", "É", "word", " ", "  ", "\n", "\x0b", "\x1f", " ", " "], 400, 30, 3) + ["same words " * 4000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for r in simhash.with_fingerprint(docs, shingle=3).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text.translate(lower))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert r.fingerprint % (1 << 64) == bits


def test_urls(spark):
    rng = random.Random(4)
    hosts = [".".join(rng.choice(["a", "B", "net", "org", "xnet", ""]) for _ in range(rng.randint(1, 4))) for _ in range(60)]
    paths = ["".join(rng.choice(["/", "x", "en", "/en/", "y/"]) for _ in range(rng.randint(0, 4))) for _ in range(60)]
    rules = {(h.lower().strip("."), "/" + p.strip("/") + "/" if p.strip("/") else "/"): rng.choice(["allow", "block"])
             for h, p in zip(hosts[:25], paths) if h.strip(".") and ".." not in h and "//" not in p}
    trie_rules = [url_filter.Rule(h, p, verdict) for (h, p), verdict in rules.items()]
    urls = [f"http://{rng.choice(hosts)}/{rng.choice(paths)}{rng.choice(['', '?q=/en/', '#/x'])}" for _ in range(600)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.judge_urls(pages, trie_rules).collect():
        host, path = re.match(r"http://([^/?#]*)([^?#]*)", r.url).groups()
        fits = [(h, p) for h, p in rules if (host.lower() == h or host.lower().endswith("." + h)) and path.startswith(p)]
        best = max(fits, key=lambda rule: (len(rule[0]), len(rule[1])), default=None)
        assert r.rule == (best and best[0] + best[1]) and (best is None or r.verdict == rules[best]), r.url


def test_benchmark_passages(spark):
    pieces = ["a ", "b ", "C-", "d9 ", "é ", "\n"]
    texts, items = _texts(pieces, 150, 40, 5), _texts(pieces, 25, 9, 6)

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for r in decontaminate.with_matches(docs, bench, window=4).select("doc_id", "contamination.*").collect():
        own, hit, found = words(texts[r.doc_id]), set(), set()
        for item, text in enumerate(items):
            w = words(text)
            for window in [w[i:i + 4] for i in range(max(len(w) - 3, 1))] if w else []:
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), sorted(found))


def test_languages_of_unseen_texts(spark):
    """Invented languages that differ in their syllables; unseen words are told by their n-grams."""
    rng = random.Random(8)
    syllables = {"one": ["ka", "ri", "to", "men"], "two": ["sch", "wul", "gen", "ot"], "three": ["ка", "ре", "лин", "то"]}
    rows = [(i, " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randint(2, 5))) for _ in range(8)), lang)
            for i, lang in enumerate([*syllables] * 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = language_id.predict(docs.filter("doc_id >= 120"), language_id.fit(docs.filter("doc_id < 120"))).collect()
    assert sum(r.lang_pred == r.lang for r in judged) >= 0.98 * len(judged) and all(0 <= r.score <= 1 for r in judged)
