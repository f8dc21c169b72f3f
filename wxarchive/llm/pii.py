"""Personal data in texts: fixed forms by pattern, other forms by a trained tagger.

E-mail and IP addresses, payment cards and international phone numbers have
fixed forms.  Names, street addresses, local phone numbers, identity numbers,
birth dates and bank accounts do not; a linear-chain conditional random field
recognises them by the shapes of their words and the words around them.  It is
trained from a small table of labelled lines and reads every word of a text.
"""

from __future__ import annotations

import itertools
import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Collection, Container, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from wxarchive.llm import crf
from wxarchive.llm.spans import Span, find_spans

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "local_phone", "identity", "birth_date", "account", "name", "address")

# The patterns start only where a match can start, so long runs take linear time.
EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
EMAIL_AFTER = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"\S+")
MARKS = ".,;:!?"
# Where the words lie that speak for a word's tag, and what they are to it.
PLACES = ((0, "is"), (-1, "last"), (1, "next"), (-1, "before"), (-2, "before"), (-3, "before"))
# What tells a word that repeats the one before it.
AGAIN = "again"
# Words that are tagged together, unless one text has more.
WORDS_AT_ONCE = 400_000

# Texts of shuffled words that the tagger learns to leave alone, words in each at least, and the share of
# known words that it must do without there.
SHUFFLED_TEXTS = 100
SHUFFLED_WORDS = 12
FORGOTTEN = 0.3

# Invented lines; [kind:...] marks personal data.
LABELLED_LINES = """
Call me at [local_phone:555-0134] after six.
phone [local_phone:555 0177] or write to the office
Tel. [local_phone:(020) 7946 0958], room 12
tel: [local_phone:030 901820]
my mobile is [local_phone:07700 900123] these days
Mobile: [local_phone:0151 23456789]
fax [local_phone:555-0199]
Phone: [local_phone:(212) 555-0147]
call [local_phone:212-555-0183] and ask for room 7
telephone [local_phone:01 70 18 99 00]
SSN [identity:078-05-1120] on file
his ssn is [identity:219-09-9999].
social security number [identity:123-45-6789]
passport [identity:X1234567] was issued in 2014
passport no. [identity:533380006]
identity card [identity:L01X00T47] of 2019
National insurance [identity:QQ123456C]
born [birth_date:12/03/1984] in the city
born on [birth_date:1979-11-02]
born on [birth_date:08/06/1962] there
date of birth: [birth_date:07.09.1991]
DOB [birth_date:01/02/1970]
dob: [birth_date:1988-04-23]
birthday [birth_date:23.12.2001]
IBAN [account:DE89 3704 0044 0532 0130 00]
iban: [account:GB82 WEST 1234 5698 7654 32]
account [account:FR14 2004 1010 0505 0001 3]
Pay to IBAN [account:ES91 2100 0418 4502 0005 1332].
account number [account:12345678]
IBAN [account:NL91 ABNA 0417 1643 00] for the rent
iban [account:IE29 AIBK 9311 5212 3456 78]
Pay to account [account:GB29 NWBK 6016 1331 9268 19].
transfer it to [account:MT84 MALT 0110 0001 2345 MTLC AST0 01S]
Kontonummer [account:12345678]
born [birth_date:12 March 1984] in the city
she was born on [birth_date:3 May 1975].
He was born on [birth_date:July 4, 1990] in a village
date of birth: [birth_date:21 October 1968]
DOB [birth_date:5 Jan 2001]
born in the town on [birth_date:the 2nd of June 1959]
geboren am [birth_date:3. Mai 1975] in der Stadt
née le [birth_date:12 mars 1984] dans la ville
nació el [birth_date:4 de julio de 1990] en la ciudad
My name is [name:John Smith] and I live here
my name is [name:Aisha Khan].
His name is [name:Peter Novak]
Name: [name:Maria Gonzalez]
name: [name:Tom O'Brien]
Full name: [name:Anna Maria Rossi]
Dear [name:Emily Clark],
Dear Mr [name:Patel],
Mr [name:Henry Walker] wrote to the office
Mrs. [name:Julia Becker] was there
Ms [name:Laura Chen] said that it was late
we met Dr. [name:Samuel Okoye] in the hall
Contact [name:Paul Martin] for the keys
please ask [name:Nina Petrova] about the room
Signed, [name:George Hill]
Yours sincerely, [name:Karen Lopez]
Mein Name ist [name:Jonas Weber] und ich bin neu
Herr [name:Klaus Fischer] kam in die Stadt
Frau [name:Sabine Vogel] ist da
je m'appelle [name:Claire Dubois] et je suis ici
Mme [name:Sophie Laurent] est dans la rue
me llamo [name:Carlos Ruiz] y soy de la ciudad
la señora [name:Elena Torres] no es de la ciudad
He lives at [address:12 Baker Street] in the town
she lives at [address:48 Mill Lane], near the river
I live at [address:7 Old Church Road].
Address: [address:221 West Park Avenue]
address: [address:15 Elm Drive], second floor
my address is [address:1600 Green Hill Road]
send it to [address:9 King Square] by noon
moved to [address:33b Station Road] last year
He lives in [address:Baker Street] in the town
she lives on [address:Mill Lane], near the river
my home is in [address:Church Road].
home address [address:5 Rose Court]
wohnt in der [address:Lindenstraße 14] in der Stadt
Anschrift: [address:Berliner Straße 102]
habite au [address:27 rue de la Paix] dans la ville
vive en la [address:Calle Mayor 18] de la ciudad
Licensed under version 2.0.
licensed under the public license, version 3
In 1998 the town had 12500 people.
from 1914 to 1918
on 12/03/2014 the bridge was opened
opened on 2014-11-02
The price is 49.99 or 1,200 in all
room 12, floor 3
chapter 4 section 2.1
at 10:30 on May 5, 2020
about 30% of 1500 cases
version 1.2.3 of the program
the 19th century
pages 120-135 of volume 3
order 123-45-67 was sent
build 20240105 of the software
scored 3-1 and 2-0
see 555-0134 in the catalogue
isbn 978-3-16-148410-0
between 5 and 10 km
the a1 road and the b52 bus
figure 3 and table 12
part number 533380006
of and to 17 that the 42 in
On 12 March 2014 the bridge was opened.
It rained on May 5, 2020 in the north
the report of 3 June 2011 was late
the treaty of 12 March 1984
The River Thames runs through London to the sea.
Licensed under the Apache License, Version 2.0.
the work is licensed under the GNU General Public License, version 3.
Licensed under the MIT License.
New York and Los Angeles are large cities
The Old Bridge Company built the road in 1902
The name of the town is old
what is the name of the river
Name of the file: report
Dear all, the office is closed today
Dear [name:Robert Young], thank you for the letter
Dear [name:Susan], please call the office
That is how it is. Then came the rain
Here it is. Water and wood are in the house.
le de le la de le un de le en le les de de le la le le de le
The street was long and the road was dark.
they live at the end of the street
we live in a small house near the river
he was born in the north of the country
the account of the war was long
on the account of the rain we stayed
please call the office or write a letter
the address of the page has changed
Contact the office for more
A house. The water was cold. Then it was dark.
It Is The End Of The World And The Sea
The The The The The The
Of Of Of Of Of Of Of
THE RIVER AND THE ROAD ARE CLOSED TODAY
READ ALL OF IT NOW AND TELL THE OTHERS
The light was good. In the morning, Water came down to the field, and wood was dry.
Der Fluss ist lang und die Stadt ist alt. Das Haus steht in der Straße.
Die Frau und der Herr sind in dem Haus mit dem Garten
Le pont est dans la ville. Une rue et un jardin sont sur la place.
La casa es de la ciudad. El agua y la madera son para el campo.
ISO 9001 and UTF 8 are two standards
take 20 large eggs and 3 cups of flour
the 12 old houses of the town
Chapter 7 The Long Road
The book was written by [name:John Carter] in the winter
a letter by [name:Mary Collins] was found
by [name:David Moore] and others
said [name:Mary Hughes], who lives near the river
said [name:Peter Lang] in the town
according to [name:David Foster] the road is closed
according to [name:Jane Wells], it was late
I spoke with [name:Peter Marsh] yesterday
she came with [name:Jane Porter] to the office
they met [name:Anna Schmidt] at the station
we saw [name:Thomas Reed] in the hall
his friend [name:Thomas Cole] was there
her sister [name:Anna Price] lives in the city
then [name:Sarah Bennett] wrote to the paper
and [name:Sarah Quinn] said that it was good
the house of [name:Michael Grant] is old
thanks to [name:Michael Stone] for the help
[name:James Wood] was born in the north of the country
[name:James Hart] and [name:Laura Hart] live here
in the words of [name:Robert Frank], it is over
a talk by [name:Robert Blake] on the history of the town
My SSN: [identity:987654321]
ssn: [identity:123121234]
SSN [identity:219099999] on file
Contact Customer Service for help
contact Technical Support for more
Please contact Customer Support about the order
please ask Technical Service for the number
Visit the Help Center or the Main Office
The Great Northern Railway ran to the coast
The University of the North is old
a map by National Press was found
according to World News the road is closed
she works with United Nations in the city
they met at Central Station in the evening
the house of Green Energy is new
Street Street Street Street Street Street in the town
"""


class _Shapes(dict[int, str]):
    """Letters as a or A and digits as 9, for ``str.translate``."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = "9" if c.isdecimal() else "A" if c.isupper() else "a" if c.isalnum() else c
        return self[code]


SHAPES = _Shapes()


def _plain(word: str) -> str:
    return word.strip(MARKS + "()").lower()


def _describe(words: Collection[str], known: Container[str]) -> list[tuple[str, str, str]]:
    """Shape in runs of at most four, closing mark and plain form of each word; words not known share one form."""
    # No word holds a blank, so all shapes are made in one go.
    shapes = re.sub(r"(.)\1{4,}", r"\1\1\1\1+", "\n".join(w.strip(MARKS) for w in words).translate(SHAPES)).split("\n")
    plain = (p if (p := _plain(w)) in known else "?" for w in words)
    return [(s, w[-1:] if w[-1:] in MARKS else "", p) for s, w, p in zip(shapes, words, plain, strict=True)]


def _names(role: str, shape: str, mark: str, plain: str) -> list[str]:
    """Names of what a word tells in its role."""
    names = [f"{role} word={plain}"]
    if role != "before":
        form = re.sub(r"(.)\1+\+?", r"\1", shape)
        names += [f"{role} shape={shape}", f"{role} form={form}", f"{role} mark={mark}", f"{role} whole={plain}{mark}"]
    return names + ["any", f"length={min(len(shape), 12)}"] * (role == "is")


def _features(words: list[str], known: Container[str]) -> list[list[str]]:
    """Names for each word of a text, from itself and the words around it."""
    about = _describe(["", "", "", *words, ""], known)
    named = [[n for step, role in PLACES for n in _names(role, *about[i + step])] for i in range(3, len(about) - 1)]
    return [names + [AGAIN] * (i > 0 and words[i] == words[i - 1]) for i, names in enumerate(named)]


def _scores(texts: list[list[str]], chain: crf.Chain) -> np.ndarray:
    """What the chain's features say about each tag, for all words of the texts."""
    # Three empty words part the texts, so that no word sees another text.
    number = defaultdict(itertools.count().__next__)
    gap = ["", "", ""]
    ids = np.fromiter((number[w] for words in texts for w in itertools.chain(gap, words)), np.int64)
    ids = np.append(ids, number[""])
    real = np.flatnonzero(ids != number[""])
    again = ids[real] == ids[real - 1]
    # Far fewer descriptions than words.
    known = {name.partition(" word=")[2] for name in chain.features if " word=" in name}
    kinds = defaultdict(itertools.count().__next__)
    kind = np.array([kinds[d] for d in _describe(number, known)])
    ids = kind[ids]
    scores = np.zeros((len(real), len(chain.tags)))
    for step, role in PLACES:
        numbers = [[chain.features[n] for n in _names(role, *k) if n in chain.features] for k in kinds]
        scores += np.stack([chain.emission[n].sum(axis=0) for n in numbers])[ids[real + step]]
    if AGAIN in chain.features:
        scores[again] += chain.emission[chain.features[AGAIN]]
    return scores


def _shuffled_text(words: list[str], draw: random.Random) -> list[str]:
    """Sentences of any words, now and then of one word repeated."""
    text: list[str] = []
    while len(text) < SHUFFLED_WORDS:
        sentence = draw.choices(words, k=draw.choice((1, 2, 4, 8)))
        if draw.random() < 0.1:
            sentence = [sentence[0].capitalize()] * draw.choice((4, 8))
        text += [sentence[0].capitalize(), *sentence[1:]]
        text[-1] += draw.choice("...!?,")
    return text


def train_tagger(lines: Iterable[str]) -> crf.Chain:
    """Learn from lines in which ``[kind:...]`` marks personal data.

    Only words of several lines are known by themselves, so that the chain
    learns from the others what to make of words it never saw.  The unmarked
    words are shuffled into further texts without personal data, which teach it
    that a capital after the end of a sentence does not make a name.
    """
    texts, tags = [], []
    for line in lines:
        text, marks = "", []
        for i, part in enumerate(re.split(r"\[(\w+:[^\]]*)\]", line)):
            kind, _, data = part.partition(":") if i % 2 else ("", "", part)
            marks += [(kind, len(text), len(text) + len(data))] * (i % 2)
            text += data
        texts.append(text.split())
        tags.append([next((k for k, a, b in marks if a <= w.start() < b), "outside") for w in WORD.finditer(text)])
    lines_with = Counter(w for words in texts for w in {_plain(w) for w in words})
    known = {"", *(w for w, n in lines_with.items() if n > 1 and not re.search(r"\d", w))}
    features = [_features(words, known) for words in texts]

    draw = random.Random(1)
    unmarked = sorted(
        {w.strip(MARKS).lower() for ws, ts in zip(texts, tags) for w, t in zip(ws, ts) if t == "outside" and re.search("[a-z]", w)}
    )
    for _ in range(SHUFFLED_TEXTS if unmarked else 0):
        words = _shuffled_text(unmarked, draw)
        features.append(_features(words, {"", *(w for w in sorted(known) if draw.random() >= FORGOTTEN)}))
        tags.append(["outside"] * len(words))
    return crf.train(features, tags)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches; one may start in the middle of a run where the last one ended."""
    at = 0
    while m := EMAIL_AFTER.match(text, at) or EMAIL.search(text, at):
        yield "email", *m.span()
        at = m.end()


def fixed_forms_in(text: str) -> Iterator[Span]:
    if "@" in text:
        yield from _emails(text)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0]) if len(m[0]) < 60 else ""
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", *m.span()


def _together(texts: list[str]) -> Iterator[tuple[list[int], list[list[str]]]]:
    """Numbers and words of the texts that hold any, as many as are tagged at once."""
    numbers, split, size = [], [], 0
    for i, text in enumerate(texts):
        if words := text.split():
            if split and size + len(words) > WORDS_AT_ONCE:
                yield numbers, split
                numbers, split, size = [], [], 0
            numbers.append(i)
            split.append(words)
            size += len(words)
    if split:
        yield numbers, split


def _tagged(texts: list[str], chain: crf.Chain) -> list[list[Span]]:
    """Spans that the tagger finds in each text."""
    found: list[list[Span]] = [[] for _ in texts]
    outside = chain.tags.index("outside")
    for numbers, split in _together(texts):
        lengths = np.array([len(words) for words in split])
        tags = crf.decode(chain, _scores(split, chain), lengths)
        for i, kinds in zip(numbers, np.split(tags, np.cumsum(lengths)[:-1]), strict=True):
            if (kinds == outside).all():
                continue
            words = list(WORD.finditer(texts[i]))
            cuts = [0, *(np.flatnonzero(np.diff(kinds)) + 1).tolist(), len(words)]
            for a, b in zip(cuts, cuts[1:]):
                if kinds[a] != outside:
                    found[i].append((chain.tags[kinds[a]], words[a].start(), words[b - 1].end()))
    return found


def _left_by(fixed: list[Span], tagged: list[Span], text: str) -> Iterator[Span]:
    """The parts of tagged spans that no fixed form covers."""
    free = np.ones(len(text), bool)
    for _, a, b in fixed:
        free[a:b] = False
    for kind, start, end in tagged:
        edges = np.flatnonzero(np.diff(free[start:end], prepend=False, append=False)) + start
        for a, b in edges.reshape(-1, 2).tolist():
            data = text[a:b].rstrip(MARKS + string.whitespace)
            a += len(data) - len(data := data.lstrip(MARKS + string.whitespace))
            # Dates and numbers have digits; words around them may not pass for one alone.
            if re.search(r"\w" if kind in ("name", "address") else r"\d", data):
                yield kind, a, a + len(data)


def personal_data(texts: list[str], chain: crf.Chain) -> list[list[Span]]:
    """Fixed forms of each text, and what the tagger finds apart from them."""
    result = []
    for text, tagged in zip(texts, _tagged(texts, chain), strict=True):
        fixed = list(fixed_forms_in(text))
        result.append(fixed + (list(_left_by(fixed, tagged, text)) if tagged else []))
    return result


def find_personal_data(text: Column, chain: crf.Chain) -> Column:
    """Personal data in each whole text as an array of spans; an empty array for null and clean texts."""
    return find_spans(text, lambda texts: personal_data(texts, chain), KINDS)


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one, null stays null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series, found: pd.Series) -> pd.Series:
        masked = []
        for whole, row in zip(texts, found, strict=True):
            at, parts = 0, []
            for span in row if whole is not None else ():
                if span["start"] >= at:
                    parts += [whole[at : span["start"]], f"[{span['kind']}]"]
                at = max(at, span["end"])
            masked.append(None if whole is None else "".join(parts) + whole[at:])
        return pd.Series(masked, dtype=object)

    return mask(text, spans)
