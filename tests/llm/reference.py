"""Plain single-machine versions of the operators, for small inputs."""

import hashlib
import math
import re
import zlib
from collections import Counter


def secrets(text):
    text = text or ""
    rules = [("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
             ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16)]
    found = [(m.start(), i, kind, m.end()) for i, (kind, pattern, group, least) in enumerate(rules)
             for m in re.finditer(pattern, text) if len(m[group]) >= least]
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
    counts = Counter(kind for _, _, kind, _ in found)
    return counts["assign"], counts["access"], counts["hex"], hashlib.sha256(spans.encode()).hexdigest()


def benchmark_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def contamination(text, items):
    words, hit, found = benchmark_words(text), set(), set()
    for item_id, item in items:
        own = benchmark_words(item)
        size = min(13, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if own else 0):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    ids = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), ids, bool(hit) and 20 * len(hit) >= len(words)


def rule_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def near_copies(rows, width=3, percent=90):
    """``{doc_id: (n_shingles, component_id)}`` over all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        size = min(width, len(words))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets, key=lambda i: len(sets[i]))
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if 100 * len(sets[a]) < percent * len(sets[b]):
                break
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}


def without_repeats(rows, width=50):
    """``{doc_id: (n_bytes, n_removed, n_spans, kept_sha256)}`` from a table of all strings."""
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    first, found = {}, {}
    for doc_id in sorted(texts):
        text, gone = texts[doc_id], set()
        for i in range(len(text) - width + 1):
            if first.setdefault(text[i:i + width], doc_id) < doc_id:
                gone.update(range(i, i + width))
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        found[doc_id] = len(text), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()
    return found


def aligned_tokens(texts, byte_tokenizer, pieces):
    """Token counts, groups, links, links of best pairs, summed link counts and groups digest per text.

    Links are compared token by token; both tokenizers see each text whole.
    """
    letters = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in letters)}
    byte_tokenizer.encode_special_tokens = True
    found, counts = [], Counter()
    for text in texts:
        a = byte_tokenizer.encode(" " + text, add_special_tokens=False) if text else None
        b = pieces.encode(text) if text else []
        side_a = [(i, bytes(letters[c] for c in token)) for i, token in zip(a.ids, a.tokens)] if text else []
        side_b = [(i, bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else
                   pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        if any(b"".join(part for _, part in side) != (" " + text).encode() for side in (side_a, side_b) if text):
            side_a = side_b = []
        placed = []
        for side in (side_a, side_b):
            at = 0
            placed.append([(i, at, at := at + len(part)) for i, part in side])
        links = [(i, j) for i, start, end in placed[0] for j, low, high in placed[1] if low < end and start < high]
        edges = sorted({end for _, _, end in placed[0]} & {end for _, _, end in placed[1]})
        groups = ["|".join(",".join(str(i) for i, _, end in side if before < end <= edge) for side in placed)
                  for before, edge in zip([0, *edges], edges)]
        counts.update(links)
        found.append((len(side_a), len(side_b), len(groups), links, ";".join(groups)))
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    return [(n_a, n_b, n_groups, len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for n_a, n_b, n_groups, links, groups in found]


def resampled(rows, targets, longest=1, percent=10, least=20, buckets=10000):
    """``{doc_id: (n_features, weight, score, rank)}``."""
    def hashed(text):
        words = benchmark_words(text)
        grams = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(gram.encode()) % buckets for gram in grams]

    docs = [(doc_id, *hashed(text)) for doc_id, text in rows]
    s, t = Counter(b for _, _, found in docs for b in found), Counter(b for text in targets for b in hashed(text)[1])
    all_s, all_t, scored = s.total() + buckets, t.total() + buckets, {}
    for doc_id, n_words, found in docs:
        gain = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in found)
        weight = gain // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        scored[doc_id] = n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    order = sorted((-score, doc_id) for doc_id, (n_words, _, _, score) in scored.items() if n_words >= least)
    ranks = {doc_id: i + 1 for i, (_, doc_id) in enumerate(order[:len(order) * percent // 100])}
    return {doc_id: (*values[1:], ranks.get(doc_id)) for doc_id, values in scored.items()}
