"""Sentences with labelled personal data, from which the field for look-alikes learns.

``[kind ...]`` marks personal data; everything else is none. Names, numbers and
addresses are invented, in ranges set aside for examples where there are any.
"""

from __future__ import annotations

import re

SENTENCES = """
write to [email ann.lee@example.org] before noon
her address is [email bo_12@mail.example.com] since May
mail [email ann.lee@example,org] for a copy
contact: [email jo.doe@example] or ask at the desk
send it to [email kim @ example.org] please
reach me under [email lee77@@example.com] any time
ask [email pat@example..net] about the keys
questions go to [email info@exampleorg] until Friday
the server [ip 192.0.2.17] did not answer
logged in from [ip 198.51.100.204] at night
ping [ip 192.0.2,17] and wait
blocked [ip 203-0-113-45] after three tries
from [ip 10.0.0,8] came nothing
host [ip 192.0.2.300] is down again
traffic from [ip 198.51.100:23] was dropped
the router at [ip 203.0.113..9] restarts
requests of [ip 192,0,2,144] were slow
paid with [card 4111111111111111] in the shop
the card [card 4111 1111 1111 1111] has expired
charged to [card 5500-0000-0000-0004] last week
card number [card 4111111111111112] was refused
use [card 4111.1111.1111.1111] for the deposit
booked on [card 5500/0000/0000/0004] by mistake
he read out [card 4012 8888 8888 1882] on the phone
her new card [card 5105105105105101] came today
refund [card 4012_8888_8888_1881] in full
the old one was [card 6011000990139425] I think
la carte [card 4929123412341234] est perdue
die Karte [card 5312345678901234] ist gesperrt
call [phone +1 303 555 0142] after lunch
ring [phone +44 20 7946 0958] for the office
the number is [phone +1 (303) 555-0143] now
phone [phone 303-555-0144] and ask for Ann
dial [phone (303) 555-0145] from outside
call me at [phone 303.555.0146] tonight
text [phone 303 555 0147] when you arrive
fax [phone 020/7946-0959] still works
his mobile [phone 07700 900123] is off
reach the desk under [phone 1-303-555-0148] all day
appelez le [phone 01 99 00 12 34] demain
Telefon [phone 030/23125-014] ab neun Uhr
call [phone 303-555-0149] [phone 303-555-0150] or come by
paid with [card 4111111111111112] [card 5105105105105106] in turn
the cards [card 4012888888881882] [card 4012888888881882] were refused
hosts [ip 192.0.2,17] [ip 192.0.2,18] are down
write to [email ann@example] [email bo@example] please
mail [email ann@example] or call [phone 303-555-0151] today
born in 1984 and married in 2009
on 2024-03-17 at 10:45 the train left
the meeting of 17.03.2024 was moved to 18.03.2024
between 1914 and 1918 some 300 houses burned
version 3.11.4 replaces 3.10 and 2.7
Licensed under CC BY-NC 4.0.
Apache License, Version 2.0.
GNU General Public License, version 3.
it costs $1,299.00 or 1.199,50 euros
about 12,500,000 people in 27 countries
see pages 112-118 and figure 4.2
ISBN 978-3-16-148410-0 is out of print
order 100045872 was shipped in 2 parcels
invoice no. 2023-004512 is due in 30 days
the population grew by 3.5% to 84,270,625 in 2021
latitude 52.5200 and longitude 13.4050
follow @annlee and @the_daily for news
he scored 21 points, 7 rebounds and 11 assists
token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" is set
commit 3b18e512dba79e4c8300dd08aeb37f8e728b8dad fixed it
token = "0a4d55a8d778e5022fab701977c5d840bbc486d0" expired
token = "7c211433f02071597741e6ff5a8ea34789abbf43" is old
token = "4e1243bd22c66e76c2ba9eddc1f91394e57f9f83" works
token = "1234567890a1b2c3d4e5f60718293a4b5c6d7e8f" is a sample
digest e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855 of nothing
id 550e8400-e29b-41d4-a716-446655440000 is taken
section 4.3.2.1 of the manual explains it
room 204 on floor 2 of block 7
the ratio is 16:9 at 1920x1080 pixels
item=42;size=10;colour=7 in the list
timestamps such as 1700000000 and 1700003600 count seconds
import it with @property and @staticmethod above
pi is 3.14159265358979 and e is 2.71828182845905
"""

_MARKED = re.compile(r"\[(\w+) ([^\]]+)\]")


def examples() -> list[tuple[str, list[tuple[int, str, int]]]]:
    """Every sentence without its marks, and start, kind and end of its personal data."""
    out = []
    for line in SENTENCES.strip().split("\n"):
        text, spans, at = "", [], 0
        for m in _MARKED.finditer(line):
            text += line[at : m.start()]
            spans.append((len(text), m[1], len(text) + len(m[2])))
            text += m[2]
            at = m.end()
        out.append((text + line[at:], spans))
    return out
