"""The tagger of personal data on lines that it did not learn from; all names, numbers and dates are made up."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest

from wxarchive.llm import crf, pii
from wxarchive.llm.jobs import personal_data_tagger

HELD_OUT = """
The play was written by [name:Helen Norris] in the autumn.
said [name:Oscar Field], who works at the mill
according to [name:Ruth Palmer] the bridge is safe
We talked to [name:David Kerr] about the garden.
she came with [name:Anna Lund] to the market
his brother [name:Peter Dale] was there too
My name is [name:Victor Hale] and I sell wood
Dear [name:Alice Turner], thank you for the parcel
Mr [name:Edgar Nash] called the office
Signed, [name:Rosa Keller]
Call me at [local_phone:555-0142] before noon.
my mobile is [local_phone:07700 900456] now
Tel. [local_phone:(020) 7946 0123], ask for the cook
My SSN: [identity:123456789]
SSN [identity:111-22-3333] was given
passport [identity:K7654321] was lost
born on [birth_date:1981-03-14]
she was born on [birth_date:9 June 1972].
DOB [birth_date:11/12/1999]
IBAN [account:DE12 5001 0517 0648 4898 90]
account number [account:87654321]
He lives at [address:31 Garden Street] in the village
Address: [address:8 North Park Road]
Contact Customer Support for the parts
The Royal Museum was closed on Monday
The Bank of the South opened in 1923
a report by National Rail was read
on 3 March 2015 the school was opened
Chapter 12 The Cold Winter
Version 4.2.1 was released in 2020
The Black Sea is deep and the White Mountain is high
In the evening the train came. Then it rained.
the price of 20 eggs is 4.50 in all
please call the station for the number of the train
"""


def test_held_out_lines():
    texts, wanted = [], set()
    for n, text in enumerate(HELD_OUT.strip().splitlines()):
        plain = ""
        for i, part in enumerate(re.split(r"\[(\w+:[^\]]*)\]", text)):
            kind, _, data = part.partition(":") if i % 2 else ("", "", part)
            if i % 2:
                wanted.add((n, kind, len(plain), len(plain) + len(data)))
            plain += data
        texts.append(plain)
    found = {(n, *span) for n, spans in enumerate(pii.personal_data(texts, personal_data_tagger())) for span in spans}
    assert len(found & wanted) / len(found) >= 0.85, sorted(found - wanted)
    assert len(found & wanted) / len(wanted) >= 0.85, sorted(wanted - found)


def test_repeated_capitalised_words_are_no_address():
    assert pii.personal_data(["Anshe " * 40 + "and the road", "Oru. Mill is in the. Der. Enzu"], personal_data_tagger()) == [[], []]


@pytest.mark.parametrize("seed", range(5))
def test_decoding_finds_the_best_of_all_tag_sequences(seed):
    draw = np.random.default_rng(seed)
    chain = crf.Chain(["a", "b", "c"], {}, np.zeros((0, 3)), draw.normal(size=(4, 3)))
    lengths = draw.permutation([1, 2, 5, 6, 5])
    scores = draw.normal(size=(lengths.sum(), 3))

    def total(tags, own):
        return own[range(len(tags)), tags].sum() + sum(chain.transition[a, b] for a, b in zip((-1, *tags), tags))

    best = [max(itertools.product(range(3), repeat=len(own)), key=lambda t: total(t, own)) for own in np.split(scores, np.cumsum(lengths)[:-1])]
    assert crf.decode(chain, scores, lengths).tolist() == [t for tags in best for t in tags]


def test_sentence_starts_are_no_names():
    # Invented words that no training line holds.
    text = "Brimmel fose the garl. Tarnow is at the wode. Ilver, and of it. Querl! Sandic to the orm."
    assert pii.personal_data([text], personal_data_tagger()) == [[]]
