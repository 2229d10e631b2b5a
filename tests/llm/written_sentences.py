"""Handwritten evaluation sentences, independent of the default tagger's training generator. All values are synthetic.

PII spans are annotated as ``«kind|value»``.
"""

import re

from casario.llm.pii_patterns import Span

ANNOTATED_SENTENCES = """
If nobody answers at reception, ring the night porter on «telephone|020 7946 0321» and wait by the gate.
Our Porto office (Tel: «telephone|912 345 678») is closed on public holidays.
For bookings phone «telephone|555-0142» before noon.
You can reach the surgery at «telephone|(415) 555-0134» on weekdays.
Fax: «telephone|030 9018201»
She left her mobile, «telephone|07700 900461», with the neighbours.
Rappelez-moi au «telephone|01 99 00 42 17» demain matin.
The hotline, «telephone|1-800-555-0175», is free of charge.
Please transfer the deposit to IBAN «account|GB82 WEST 1234 5698 7654 32» by Friday.
Bankverbindung: «account|DE02 1203 0000 0000 2020 51», Verwendungszweck Miete.
The rent goes to «account|NL02 TEST 0123 4567 89» every month.
He read out the card, «account|5500 0055 5555 5550», twice.
Refunds are paid into account number «account|31926819» within ten days.
The declined card was «account|4000123412341234» according to the log.
Her social security number is «identity|900-45-6789», as the form shows.
Passport number «identity|X12345678» expires next spring.
O contribuinte com o NIF «identity|999888777» pediu a certidão.
The laptop with MAC address «device|00:1b:44:11:3a:b7» joined the network at dawn.
Requests came from «device|2001:db8:85a3:12f0:77aa:8a2e:0370:7334» all night.
Write to «mailbox|joana [at] correio [dot] example» if the link is broken.
Send your entry to «mailbox|editor (at) gazette (dot) example» before March.
The lecture was given by Dr. «person|Miriam Okonkwo-Hale» of the botany department.
Mrs «person|Thistlewood» has kept bees since the war.
Dear «person|Oliver», thank you for the parcel.
Hello, my name is «person|Priya Raman» and I would like to complain.
According to Prof. «person|Henrik J. Lindqvist», the lake is shrinking.
Gestern hat Frau «person|Brandauer» den Vertrag unterschrieben.
Name: «person|Carlos Mendonça»
We owe the discovery to «person|Tabitha Greenhalgh», who was then a student.
token = "«secret|QWERTYuiopASDFghjklZXCVbnmQWERTYuiop»"
export SERVICE_API_KEY=«secret|9fK2mQx7Lw0pZr5Tn8Vb3Hc6»
Authorization: Bearer «secret|c0ffee00c0ffee11c0ffee22c0ffee33»
The temporary password is «secret|Walrus2931», so change it soon.
db.connect(user="app", password="«secret|hunter22x»")
Someone pasted «secret|ghp_Zx81LmQ0pW7eRt5YuI3oAs9DfG2hJk4LzXc6» into the chat.
pi is 3.141592653589793 to double precision.
Dear Customer, your parcel is on its way.
Dear Residents, the water will be off on Tuesday.
The speed of light is 299 792 458 metres per second.
Between 1914 and 1918 the town lost 2,340 of its 19,800 inhabitants.
The meeting moved from 09:30 to 14:15 on 2031-06-02.
Upgrade to version 10.4.2 or later before installing the driver.
See ISBN 978-0-00-000000-2, pages 114-131.
The regression appeared in commit 3fa9c1d and was reverted the same day.
Your password is too short, and the token has expired.
The Royal Botanic Gardens lie south of the River Thames.
Mr. President, the committee has finished its report.
Revenue rose 12.5% to $4,310,000 in the third quarter.
The summit stands at 46.5583, 7.8352 and can be reached in six hours.
Scores were 14 9 22 31 8 17 over the six rounds.
token = lexer.next_token()
The file weighs 1073741824 bytes and opens slowly.
Call me when the train gets in.
Set the background to #1e90ff and the margin to 12px.
Flight TP1352 leaves from gate 41B.
Article 12(3) of Regulation 2016/679 applies.
Euler's number begins 2.718281828459045 and never repeats.
AbstractSingletonProxyFactoryBean is the name of a class.
The secret of good bread is patience.
Order 480221937 was shipped on 3 May.
""".strip().split("\n")


def unmarked(sentence: str) -> tuple[str, list[Span]]:
    text, spans = "", []
    for prefix, kind, value in re.findall(r"([^«]*)(?:«(\w+)\|([^»]+)»)?", sentence):
        text += prefix
        spans += [Span(kind, len(text), len(text) + len(value))] if kind else []
        text += value
    return text, spans
