"""Snowball Russian stemmer and stop words, as a plain per-word function.

Implements the published Snowball Russian algorithm (M. Porter, "Snowball:
A language for stemming algorithms", 2001; snowballstem.org). All endings
are searched in RV, the part of the word after its first vowel; the
derivational ending must also lie in R2. Within each ending class the
longest ending present wins; if that ending needs a preceding 'а' or 'я'
and lacks it, the class does not match.

This runs inside a Pandas UDF on executors (see :mod:`tableworks.functions.text`).
"""

from __future__ import annotations

# The Snowball Russian stop-word list, in its published order.
STOP_WORDS = (
    "и в во не что он на я с со как а то все она так его но да ты к у же вы за бы по только ее "
    "мне было вот от меня еще нет о из ему теперь когда даже ну вдруг ли если уже или ни быть был "
    "него до вас нибудь опять уж вам сказал ведь там потом себя ничего ей может они тут где есть "
    "надо ней для мы тебя их чем была сам чтоб без будто человек чего раз тоже себе под жизнь будет "
    "ж тогда кто этот говорил того потому этого какой совсем ним здесь этом один почти мой тем "
    "чтобы нее кажется сейчас были куда зачем сказать всех никогда сегодня можно при наконец два "
    "об другой хоть после над больше тот через эти нас про всего них какая много разве сказала три "
    "эту моя впрочем хорошо свою этой перед иногда лучше чуть том нельзя такой им более всегда "
    "конечно всю между"
).split()

VOWELS = frozenset("аеиоуыэюя")

# Ending classes of the algorithm. "after_a" endings must follow 'а' or 'я'.
PERFECTIVE_GERUND_AFTER_A = ("в", "вши", "вшись")
PERFECTIVE_GERUND = ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись")
ADJECTIVE = ("ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым", "ом",
             "его", "ого", "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею")
PARTICIPLE_AFTER_A = ("ем", "нн", "вш", "ющ", "щ")
PARTICIPLE = ("ивш", "ывш", "ующ")
REFLEXIVE = ("ся", "сь")
VERB_AFTER_A = ("ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны",
                "ть", "ешь", "нно")
VERB = ("ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл", "им", "ым",
        "ен", "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить", "ыть", "ишь", "ую", "ю")
NOUN = ("а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей", "ой",
        "ий", "й", "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы", "ь", "ию",
        "ью", "ю", "ия", "ья", "я")
SUPERLATIVE = ("ейш", "ейше")
DERIVATIONAL = ("ост", "ость")


def _regions(word: str) -> tuple[int, int]:
    """Start indexes of RV and R2 (the word length when a region is empty).

    RV follows the first vowel. R1 follows the first non-vowel after a
    vowel; R2 is the same rule applied again inside R1.
    """
    n = len(word)

    def past(pos: int, vowel: bool) -> int:
        while pos < n and (word[pos] in VOWELS) != vowel:
            pos += 1
        return pos + 1 if pos < n else n

    rv = past(0, True)
    r1 = past(rv, False) if rv < n else n
    r2 = past(past(r1, True), False) if r1 < n else n
    return rv, r2


def _longest(word: str, start: int, *groups: tuple[str, ...]) -> tuple[str, int] | None:
    """Longest ending from ``groups`` that fits in ``word[start:]``, with its group index."""
    best = None
    for g, endings in enumerate(groups):
        for e in endings:
            if len(word) - len(e) >= start and word.endswith(e):
                if best is None or len(e) > len(best[0]):
                    best = (e, g)
    return best


def _strip(word: str, start: int, after_a: tuple[str, ...], plain: tuple[str, ...]) -> str | None:
    """Remove the longest ending of a class; None when the class does not match."""
    hit = _longest(word, start, after_a, plain)
    if hit is None:
        return None
    ending, group = hit
    cut = len(word) - len(ending)
    if group == 0 and not (cut - 1 >= start and word[cut - 1] in "ая"):
        return None
    return word[:cut]


def stem(word: str) -> str:
    """Snowball Russian stem of one lower-case word ('ё' already folded to 'е')."""
    word = word.replace("ё", "е")
    rv, r2 = _regions(word)
    if rv >= len(word):
        return word

    # Step 1
    out = _strip(word, rv, PERFECTIVE_GERUND_AFTER_A, PERFECTIVE_GERUND)
    if out is None:
        refl = _strip(word, rv, (), REFLEXIVE)
        if refl is not None:
            word = refl
        adj = _strip(word, rv, (), ADJECTIVE)
        if adj is not None:
            part = _strip(adj, rv, PARTICIPLE_AFTER_A, PARTICIPLE)
            out = part if part is not None else adj
        else:
            out = _strip(word, rv, VERB_AFTER_A, VERB)
            if out is None:
                out = _strip(word, rv, (), NOUN)
    if out is not None:
        word = out

    # Step 2
    if len(word) - 1 >= rv and word.endswith("и"):
        word = word[:-1]

    # Step 3
    hit = _longest(word, rv, DERIVATIONAL)
    if hit is not None and len(word) - len(hit[0]) >= r2:
        word = word[: len(word) - len(hit[0])]

    # Step 4
    hit = _longest(word, rv, SUPERLATIVE, ("н",), ("ь",))
    if hit is not None:
        ending, group = hit
        if group == 0:
            word = word[: len(word) - len(ending)]
            if len(word) - 2 >= rv and word.endswith("нн"):
                word = word[:-1]
        elif group == 1:
            if len(word) - 2 >= rv and word.endswith("нн"):
                word = word[:-1]
        else:
            word = word[:-1]
    return word
