"""Porter's 1980 suffix stripping with the usual extensions.

Each letter counts as a consonant (c) or vowel (v); a word's *shape* is the
string of these.  A letter's kind depends on the letters before it only, so
the shape of a beginning is the beginning of the shape, and every condition
of the algorithm is a test on it: the measure is the number of times ``vc`` occurs.

Extensions to the published algorithm:

* words of one or two characters stay as they are, and a few words have fixed stems;
* four-letter words in ``ies`` or ``ied`` end in ``ie``; other ``ied`` endings become ``i``;
* ``y`` becomes ``i`` only after a consonant that is not the first letter;
* a vowel and a consonant alone also count as a short syllable;
* ``alli`` gives ``al`` and the second step runs again, ``bli`` gives ``ble``
  (instead of ``abli``), ``fulli`` gives ``ful`` and ``logi`` gives ``log``.
"""

from __future__ import annotations

# Words with fixed stems.
FIXED_STEMS = {
    "skies": "sky", "sky": "sky", "dying": "die", "lying": "lie", "tying": "tie", "news": "news",
    "innings": "inning", "inning": "inning", "outings": "outing", "outing": "outing",
    "cannings": "canning", "canning": "canning", "howe": "howe", "proceed": "proceed",
    "exceed": "exceed", "succeed": "succeed",
}

# Endings and what replaces them if the rest has a measure of 1 or more.
SECOND_STEP = {
    "ational": "ate", "tional": "tion", "enci": "ence", "anci": "ance", "izer": "ize", "bli": "ble",
    "alli": "al", "entli": "ent", "eli": "e", "ousli": "ous", "ization": "ize", "ation": "ate",
    "ator": "ate", "alism": "al", "iveness": "ive", "fulness": "ful", "ousness": "ous",
    "aliti": "al", "iviti": "ive", "biliti": "ble", "fulli": "ful", "logi": "log",
}
THIRD_STEP = {"icate": "ic", "ative": "", "alize": "al", "iciti": "ic", "ical": "ic", "ful": "", "ness": ""}

# Endings that go if the rest has a measure of 2 or more.
FOURTH_STEP = ("al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion",
               "ou", "ism", "ate", "iti", "ous", "ive", "ize")


def shape(word: str) -> str:
    """``c`` or ``v`` for every letter; y is a vowel after a consonant."""
    kinds = []
    for letter in word:
        vowel = letter in "aeiou" or (letter == "y" and kinds and kinds[-1] == "c")
        kinds.append("v" if vowel else "c")
    return "".join(kinds)


def measure(beginning: str) -> int:
    return shape(beginning).count("vc")


def ends_short(word: str) -> bool:
    """Whether the word ends in a short syllable, as in ``hop`` - but not ``snow``, ``box`` or ``tray``."""
    kinds = shape(word)
    return kinds == "vc" or (kinds.endswith("cvc") and word[-1] not in "wxy")


def longest_ending(word: str, endings) -> str | None:
    return max((e for e in endings if word.endswith(e)), key=len, default=None)


def plural(word: str) -> str:
    if word.endswith("ies"):
        return word[:-1] if len(word) == 4 else word[:-2]
    if word.endswith("sses"):
        return word[:-2]
    return word[:-1] if word.endswith("s") and not word.endswith("ss") else word


def past_or_participle(word: str) -> str:
    if word.endswith("ied"):
        return word[:-1] if len(word) == 4 else word[:-2]
    if word.endswith("eed"):
        return word[:-1] if measure(word[:-3]) else word
    ending = longest_ending(word, ("ed", "ing"))
    if ending is None or "v" not in shape(word[:-len(ending)]):
        return word
    rest = word[:-len(ending)]
    if rest.endswith(("at", "bl", "iz")):
        return rest + "e"
    if rest[-2:-1] == rest[-1] and shape(rest)[-1] == "c":
        return rest if rest[-1] in "lsz" else rest[:-1]
    return rest + "e" if measure(rest) == 1 and ends_short(rest) else rest


def final_y(word: str) -> str:
    return word[:-1] + "i" if len(word) > 2 and word[-1] == "y" and shape(word)[-2] == "c" else word


def derived(word: str, endings: dict[str, str]) -> str:
    ending = longest_ending(word, endings)
    if ending is None:
        return word
    # The l of "logi" belongs to the rest.
    if not measure(word[:-3] if ending == "logi" else word[:-len(ending)]):
        return word
    word = word[:-len(ending)] + endings[ending]
    return derived(word, endings) if ending == "alli" else word


def residual(word: str) -> str:
    ending = longest_ending(word, FOURTH_STEP)
    if ending is None or measure(word[:-len(ending)]) < 2:
        return word
    rest = word[:-len(ending)]
    return word if ending == "ion" and rest[-1] not in "st" else rest


def tidy(word: str) -> str:
    if word.endswith("e"):
        rest = word[:-1]
        syllables = measure(rest)
        if syllables > 1 or (syllables == 1 and not ends_short(rest)):
            word = rest
    return word[:-1] if word.endswith("ll") and measure(word[:-1]) > 1 else word


def stem(word: str) -> str:
    """The stem of one token; upper case is folded."""
    word = word.lower()
    if len(word) <= 2 or word in FIXED_STEMS:
        return FIXED_STEMS.get(word, word)
    word = final_y(past_or_participle(plural(word)))
    return tidy(residual(derived(derived(word, SECOND_STEP), THIRD_STEP)))
