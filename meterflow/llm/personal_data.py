"""Personal data in documents: exact patterns plus a conditional random field.

E-mail addresses, IP addresses, card numbers and phone numbers with exact forms
are found by pattern. A linear-chain conditional random field over word shapes finds
further ones, such as access tokens, phone numbers without a country code, and numbers
that stand so close together that the patterns take them for one. It is trained
from a small labelled table and decoded by Viterbi for many stretches of text at once.
"""

from __future__ import annotations

import functools
import itertools
import re
import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import in_small_batches

KINDS = ("email", "ip", "card", "phone", "secret")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,base:boolean>>"

_DIGITS = re.compile(r"[0-9]")
# What follows an address's name, and the characters of a name: looking for the name first
# would start anew at every letter of a long word.
_AT_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME = frozenset(string.ascii_letters + string.digits + "._%+-")
# Every number, with three more after dots where they follow.
_IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Made-up sentences with the personal data marked as [kind:text]. Numbers that are
# none of it teach the model to leave such alone.
LABELLED = """
my token = "[secret:9f86d081884c7d659a2feaa0c55ad015a3bf4f1b]" is old
the api_key = "[secret:a3c1f09b77de4410bb3cfe0912d5ce7704aa1be9]" was shared
password: [secret:hT7kqP29xLmz81Qw] for the server
TOKEN = "[secret:7C4A8D09CA3762AF61E59520943DC26494F8941B]" AND MORE
secret = '[secret:0beec7b5ea3f0fdbc95d0dd47f3c5bc275da8a33]'
use key [secret:sk4f9a8b7c6d5e4f3a2b1c0d9e8f7a6b] here
token = "[secret:62cdb7020ff920e5aa642c3d4066950dd1f01f4d]" ### le
password: [secret:CorrectHorseBatteryStaple] for the server
the password: [secret:BlueRiverMorningTrain] was changed
token = "[secret:QwErTyUiOpAsDfGh]" is old
secret: [secret:WinterAppleGuitarStone] they said
the OpenStreetMapFoundation wrote in 2004
an InternationalBusinessMachines engineer and a PostgreSQLDatabase server
password: is asked for when you enter
call [phone:(555) 010-2233] after noon
phone [phone:555-010-4477] or mail
tel. [phone:(212) 555-0187] is open
reach me at [phone:212.555.0143] please
my number is [phone:415 555 0132] now
ring [phone:+1 (974) 555-0143] [card:4111111111111111] thanks
numbers [phone:+1 (614) 555-0199] [phone:+1 (729) 555-0121] were called
the [phone:+44 20 7946 0958] [ip:10.0.0.7] line
cards [card:5555555555554444] [card:4012888888881881] were used
paid with [card:4111111111111111] [card:5105105105105100] at once
hosts [ip:192.168.10.5] [ip:172.16.254.1] answered
from [ip:203.0.113.9] to the server
write to [email:ann.lee@mail.example.com] or [email:bo@example.org] soon
mail [email:kim23@example.net] the form
Licensed under CC BY-NC 4.0.
GNU General Public License, version 3.
Apache License, Version 2.0 applies
in 1998 there were 1,234 people
chapter 12 on page 345 of 2000
the year 2024 and the year 1999 were
at 10:30 on 12.05.2021 we met
from 2020-01-15 to 2021-12-31 only
room 101 costs 250 euros for 3 nights
the result was 3.14159 or 2.71828 in all
order 20230044551 of 15 items came
it grew by 12% to 4500 units
version 1.2.3 came after 1.2.2 here
isbn 9780306406157 is a book
scored 3-2 in 2010 and 10-7 later
population 8336817 in 2020 census
about 100 000 000 stars are there
the 1st and 2nd of 30 days
page 404 not found in 15 ms
commit 4f2a9c1 fixed 2 bugs
section 5.3.1 of part 7
@ home and @ work
sold @ 5 each
"""

_STATES = ("", "email", "ip", "card", "secret", "phone", "more phone")
_MARK = re.compile(r"\[(\w+):([^\]]*)\]")
_WORD = re.compile(r"\S+")
_SHAPE = re.compile(r"[0-9]+|[A-Za-z]+|[^\W\d_]+")
_INNER_CAPITAL = re.compile(r"[a-z][A-Z]")
_BATCH_CELLS = 200_000
CHARACTERS_AT_ONCE = 1_000_000
# Distinct words whose shape a worker remembers.
KNOWN_WORDS = 50_000
# How much more a word may speak for what follows it before it is looked at closely.
MOST_PULL = 0.5


def _few_digits(text: str) -> int:
    return len(re.sub(r"[^0-9]", "", text))


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _is_card(text: str) -> bool:
    digits = [int(d) for d in re.sub(r"[^0-9]", "", text)[-20:]]
    if not 14 <= len(digits) <= 19:
        return False
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for host in _AT_HOST.finditer(text):
        start = host.start()
        while start > end and text[start - 1] in _NAME:
            start -= 1
        if start < host.start():
            end = host.end()
            yield start, end


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything that has an exact form."""
    spans = [("email", *span) for span in _emails(text)] if "@" in text else []
    if _DIGITS.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if m[1] and _is_ip(m[0])]
        spans += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
        if "+" in text:
            spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= _few_digits(m[0]) <= 15]
    return spans


def _shape(word: str) -> str:
    """Runs of digits as their length, runs of letters as ``a``; a long mix of both
    as ``mix``, and long words with capitals inside as ``Mixed``."""
    if word.isalpha() and (word.islower() or word.istitle()):
        return "a"
    core = word.strip("\"'`.,;:!?#$%&*|")
    if len(core) >= 12 and core.isalnum() and not core.isdigit():
        if _DIGITS.search(core):
            return "mix"
        if _INNER_CAPITAL.search(core):
            return "Mixed"
    return _SHAPE.sub(lambda m: str(min(len(m[0]), 20)) if m[0][0].isdigit() else "a", core[:40])


def _said(word: str) -> str:
    return word.lower()[:20]


def _read_marked(line: str) -> tuple[list[str], list[int]]:
    """The words of a labelled sentence and the state of each."""
    text, states, at = "", {}, 0
    for mark in _MARK.finditer(line):
        text += line[at : mark.start()]
        for k, word in enumerate(_WORD.finditer(mark[2])):
            states[len(text) + word.start()] = _STATES.index("more phone" if k and mark[1] == "phone" else mark[1])
        text, at = text + mark[2], mark.end()
    text += line[at:]
    words = list(_WORD.finditer(text))
    return [w[0] for w in words], [next((s for p, s in states.items() if w.start() <= p < w.end()), 0) for w in words]


class RandomField:
    """Weights per feature and state, and per pair of neighbouring states.

    What the model knows about a word is its shape, those before and after it, and the
    word before it. Shapes and words that no labelled sentence has count as unknown.
    """

    def __init__(self, sentences: Sequence[str], rounds: int = 200, rate: float = 0.3, decay: float = 0.003):
        read = [_read_marked(s) for s in sentences if s.strip()]
        # Number 0 is unknown; a text's edge has the shape and word ''.
        self._shapes = {s: i for i, s in enumerate(dict.fromkeys(["", *(_shape(w) for words, _ in read for w in words)]), 1)}
        self._words = {w: i for i, w in enumerate(dict.fromkeys(["", *(_said(w) for words, _ in read for w in words)]), 1)}
        shapes, n = len(self._shapes) + 1, len(_STATES)
        # Places of the features in the table of weights: each word's own, then one per
        # shape here, before and after, per pair of shapes, and per word before.
        self._places = np.cumsum([1, shapes, shapes, shapes, shapes**2])
        self._taught = np.zeros(1 + 3 * shapes + shapes**2 + len(self._words) + 1, bool)
        self.weights, self.steps = np.zeros((len(self._taught), n)), np.zeros((n, n))
        self.weights[0, 0] = 1.0
        self._settle()
        if not read:
            return
        longest = max(len(w) for w, _ in read)
        known = np.zeros((len(read), longest, 6), int)
        gold, real = np.zeros((len(read), longest), int), np.zeros((len(read), longest), bool)
        for i, (words, states) in enumerate(read):
            known[i, : len(words)] = self._features(*self._context(words, np.array([len(words)])))
            gold[i, : len(words)], real[i, : len(words)] = states, True
        self._taught[known[real]] = True
        is_gold = np.eye(n)[gold] * real[..., None]
        pairs = np.einsum("sti,stj->ij", is_gold[:, :-1], is_gold[:, 1:])
        seen = [np.zeros_like(self.weights), np.zeros_like(self.steps)]
        for _ in range(rounds):
            state_odds, pair_odds = self._expected(self.weights[known].sum(2), real)
            change = np.zeros_like(self.weights)
            np.add.at(change, known[real], (is_gold - state_odds)[real][:, None, :])
            for own, step, total in zip((self.weights, self.steps), (change, pairs - pair_odds), seen, strict=True):
                step = step - decay * own
                total += step**2
                own += rate * step / np.sqrt(total + 1e-8)
            self.weights[~self._taught] = 0
        self._settle()

    @functools.cached_property
    def _seen(self) -> Callable[[str], int]:
        """The numbers of a word and its shape in one, remembered by each worker."""
        # Holding on to the tables only, not to the model, lets both go with their task.
        shapes, words = self._shapes, self._words
        return functools.lru_cache(KNOWN_WORDS)(lambda w: words.get(_said(w), 0) * (len(shapes) + 1) + shapes.get(_shape(w), 0))

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "_seen"}

    def _context(self, words: Sequence[str], lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """For every word of some texts, one after the other: the shapes before, here and
        after, and the word before."""
        word, here = np.divmod(np.fromiter(map(self._seen, words), int, len(words)), len(self._shapes) + 1)
        before, said, after = np.roll(here, 1), np.roll(word, 1), np.roll(here, -1)
        ends = np.cumsum(lengths[lengths > 0])
        starts = ends - lengths[lengths > 0]
        before[starts], said[starts], after[ends - 1] = self._shapes[""], self._words[""], self._shapes[""]
        return before, here, after, said

    def _features(self, before: np.ndarray, here: np.ndarray, after: np.ndarray, said: np.ndarray) -> np.ndarray:
        """Six rows of the table of weights for each word."""
        own, earlier, later, pair, spoken = self._places
        both = before * (len(self._shapes) + 1) + here
        return np.stack([np.zeros_like(here), own + here, earlier + before, later + after, pair + both, spoken + said], -1)

    def _settle(self) -> None:
        """Finds the neighbouring shapes between which a word is nothing for certain.

        Being nothing must beat each other state by more than neighbouring states could
        make good, whatever word comes before, except for a few telling ones.
        """
        steps, shapes = self.steps, np.arange(len(self._shapes) + 1)
        self._gain = (steps - steps[:, :1]).max(0, initial=0) + (steps - steps[:1]).max(1, initial=0)
        pull = (self.weights - self.weights[:, :1])[self._places[4] :].max(1)
        self._telling = pull > MOST_PULL
        self._calm = np.zeros((len(shapes),) * 3, bool)
        for before in shapes:
            rows = self._features(*np.broadcast_arrays(before, shapes[:, None], shapes, 0))[..., :5]
            scores = self.weights[rows].sum(2)
            self._calm[before] = (scores[..., 1:] + self._gain[1:] + MOST_PULL < scores[..., :1]).all(2)

    def _expected(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected states and state pairs, by the forward-backward recursions."""
        steps, odds = np.exp(self.steps), np.exp(scores - scores.max(2, keepdims=True)) * real[..., None]
        length = scores.shape[1]
        ahead, back = np.zeros_like(odds), np.ones_like(odds)
        ahead[:, 0] = odds[:, 0] / odds[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            ahead[:, t] = (ahead[:, t - 1] @ steps) * odds[:, t]
            ahead[:, t] /= np.maximum(ahead[:, t].sum(1, keepdims=True), 1e-300)
        for t in range(length - 2, -1, -1):
            go = (odds[:, t + 1] * back[:, t + 1]) @ steps.T
            back[:, t] = np.where(real[:, t + 1, None], go / np.maximum(go.sum(1, keepdims=True), 1e-300), 1.0)
        states = ahead * back
        states /= np.maximum(states.sum(2, keepdims=True), 1e-300)
        pairs = ahead[:, :-1, :, None] * steps * (odds * back)[:, 1:, None, :]
        pairs /= np.maximum(pairs.sum((2, 3), keepdims=True), 1e-300)
        return states, (pairs * real[:, 1:, None, None]).sum((0, 1))

    def decode(self, words: Sequence[str], lengths: np.ndarray) -> np.ndarray:
        """The likeliest state of every word of some texts, one after the other, by Viterbi.

        Only the stretches between words that are nothing for certain are decoded.
        """
        states = np.zeros(len(words), int)
        before, here, after, said = self._context(words, lengths)
        places = np.flatnonzero(~self._calm[before, here, after] | self._telling[said])
        scores = self.weights[self._features(before[places], here[places], after[places], said[places])].sum(1)
        unsettled = (scores[:, 1:] + self._gain[1:] >= scores[:, :1]).any(1)
        places, scores, steps = places[unsettled], scores[unsettled], self.steps
        if not len(places):
            return states
        text = np.searchsorted(np.cumsum(lengths), places, "right")
        edges = np.flatnonzero((np.diff(places) > 1) | (np.diff(text) > 0)) + 1
        starts, ends = np.append(0, edges), np.append(edges, len(places))
        # Settled neighbours, of state 0, pull on the ends of a stretch.
        begins, stops = np.cumsum(lengths)[text] - lengths[text], np.cumsum(lengths)[text]
        scores[starts] += steps[0] * (places[starts] > begins[starts])[:, None]
        scores[ends - 1] += steps[:, 0] * (places[ends - 1] < stops[ends - 1] - 1)[:, None]
        order = np.argsort(ends - starts, kind="stable")
        while len(order):
            longest = ends[order[-1]] - starts[order[-1]]
            size = max(_BATCH_CELLS // longest, 1)
            batch, order = order[-size:], order[:-size]
            length = ends[batch] - starts[batch]
            at = np.minimum(starts[batch, None] + np.arange(longest), len(places) - 1)
            came_from, best = np.zeros((len(batch), longest, len(steps)), np.int8), scores[at[:, 0]]
            # Stretches lie in order of length, so those that go on at step t come last.
            going_on = np.searchsorted(length, np.arange(longest), "right")
            for t in range(1, longest):
                on = going_on[t]
                reach = best[on:, :, None] + steps
                came_from[on:, t] = reach.argmax(1)
                best[on:] = reach.max(1) + scores[at[on:, t]]
            state = best.argmax(1)
            for t in range(longest - 1, -1, -1):
                on = going_on[t]
                states[places[at[on:, t]]] = state[on:]
                state[on:] = came_from[np.arange(on, len(batch)), t, state[on:]]
        return states


def _trimmed(text: str, start: int, end: int, kind: str) -> tuple[int, int]:
    """The span without quotes and punctuation around it, or a key before ``=``."""
    inner = re.search(r"\(?\+?[0-9].*[0-9]" if kind in ("phone", "card", "ip") else r"[^\W_].*[^\W_]", text[start:end], re.DOTALL)
    return (start + inner.start(), start + inner.end()) if inner else (start, start)


def _holds(kind: str, text: str) -> bool:
    """An exact check of what the model proposes."""
    if kind == "card":
        return _is_card(text)
    if kind == "ip":
        return _is_ip(text)
    if kind == "email":
        return "@" in text[1:-1]
    if kind == "phone":
        return 7 <= _few_digits(text) <= 15
    return len(text) >= 12


def find_spans(texts: Sequence[str], model: RandomField) -> list[list[tuple[str, int, int, bool]]]:
    """(kind, start, end, base) of each text's personal data, by place.

    Spans of the model are added where no exact one lies. Texts are read a few at a
    time, so the memory needed follows the longest one, not the batch.
    """
    cuts = np.cumsum([len(t) for t in texts]) // CHARACTERS_AT_ONCE
    groups = itertools.groupby(zip(cuts.tolist(), texts, strict=True), key=lambda pair: pair[0])
    return [spans for _, group in groups for spans in _find_spans([t for _, t in group], model)]


def _find_spans(texts: Sequence[str], model: RandomField) -> list[list[tuple[str, int, int, bool]]]:
    found = [[(*s, True) for s in base_spans(t)] for t in texts]
    split = [t.split() for t in texts]
    lengths = np.array([len(words) for words in split], int)
    states = model.decode([w for words in split for w in words], lengths)
    ends = np.cumsum(lengths)
    hits = np.flatnonzero(states)
    for i in np.unique(np.searchsorted(ends, hits, "right")).tolist():
        own = states[ends[i] - lengths[i] : ends[i]].tolist()
        words, k = list(_WORD.finditer(texts[i])), 0
        while k < len(words):
            first, state = k, own[k]
            k += 1
            if not state:
                continue
            while _STATES[state].endswith("phone") and k < len(words) and _STATES[own[k]] == "more phone":
                k += 1
            kind = "phone" if state >= 5 else _STATES[state]
            start, end = _trimmed(texts[i], words[first].start(), words[k - 1].end(), kind)
            if end > start and _holds(kind, texts[i][start:end]) and all(end <= s[1] or start >= s[2] for s in found[i]):
                found[i].append((kind, start, end, False))
    return [sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])) for spans in found]


def personal_spans(text: Column | str, model: RandomField | None = None) -> Column:
    """The personal data of a text column as an array of spans in code points, the
    end excluded; ``base`` tells exact patterns from the model's finds. Empty for NULL."""
    own = model or RandomField(LABELLED.splitlines())

    @F.pandas_udf(SPAN_TYPE)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = find_spans([t or "" for t in texts], own)
            yield pd.Series([[dict(zip(("kind", "start", "end", "base"), s, strict=True)) for s in f] for f in found], dtype=object)

    return find(text)


def find_personal_data(docs: DataFrame, model: RandomField | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` of every row; whole texts are read, in time near their length.

    NULL and empty texts have no spans; repeated rows and repeated or NULL ids are
    searched like any other row, and an empty table gives an empty result.
    """
    return in_small_batches(docs).select("doc_id", personal_spans("text", model).alias("spans"))


def _masked(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, at = [], 0
    for kind, start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, model: RandomField | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, as ``[EMAIL]``.

    A NULL text stays NULL; other columns are unchanged, except that ``n_chars``
    follows the new text where the table has it.
    """
    own = model or RandomField(LABELLED.splitlines())

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            known = [t or "" for t in texts]
            found = find_spans(known, own)
            yield pd.Series([t if t is None else _masked(t, f) for t, f in zip(texts, found, strict=True)], dtype=object)

    masked = in_small_batches(docs).withColumn("text", mask("text"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked
