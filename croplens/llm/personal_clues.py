"""What may be a person's number, address or name, or a short password, and what speaks for and against it.

None of these has an exact format. Each pattern finds candidates; three pairs of
expressions vote on them: the form of the candidate, the cue words right before
it, and its make-up. Words and forms are English, German, French and Spanish.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Clues:
    """A kind's candidates, and expressions for and against them; those for ``cue`` see the lower-case text before."""

    kind: str
    pattern: str
    form: tuple[str, str]
    cue: tuple[str, str]
    make_up: tuple[str, str]

    def in_question(self, span: Column) -> Column:
        """Whether form or cue speak for a candidate; all others, and any of over 200 characters, are ordinary text."""
        votes = self.votes(span)
        return (F.length(span["value"]) <= 200) & ((votes[0] == 1) | (votes[1] == 1))

    def votes(self, span: Column) -> Column:
        """Votes on a candidate: 1 for the kind, 0 against it, -1 to abstain."""
        seen = ((span["value"], self.form), (span["before"], self.cue), (span["value"], self.make_up))
        return F.array(*(F.when(text.rlike(against), 0).when(text.rlike(good), 1).otherwise(-1)
                         for text, (good, against) in seen))

    def features(self, span: Column) -> Column:
        """Yes-or-no features of a candidate for the final classifier."""
        votes = self.votes(span)
        return F.array(*(votes[i] == vote for i in range(3) for vote in (0, 1)), F.length(span["value"]) >= 12)


FIRST_NAMES = """Aaron Adam Adrian Agnes Ahmed Alan Albert Alejandro Alex Alexander Alexandra Alfred Alice Alicia Amanda
Amelia Amélie Andrea Andreas Andrew Angela Anna Anne Annette Anthony Antoine Antonio Arthur Barbara Beatriz Benjamin
Bernard Bernd Birgit Brandon Brenda Brian Camille Carl Carla Carlos Carmen Carol Caroline Catherine Cécile Charles
Charlotte Chloé Christian Christina Christine Christoph Christopher Claire Claudia Clara Cristina Cynthia Daniel Daniela
David Deborah Dennis Diana Diego Dieter Dirk Donald Donna Dorothy Edward Elena Elisabeth Elizabeth Emily Emma Emmanuel
Eric Erika Ethan Eugene Fatima Felix Fernando Florian Francisco Frank Franz François Françoise Frédéric Friedrich Gabriel
Gabriele Gary George Georg Gerald Gerhard Gloria Grace Gregory Guillaume Günter Hannah Hans Harold Heather Heike Heinrich
Helen Helga Helmut Henri Henry Hélène Isabel Isabelle Ingrid Jack Jacob Jacques Jakob James Jane Janet Jason Javier Jean
Jeffrey Jennifer Jeremy Jessica Jesús Joan Johann Johannes John Jonas Jonathan Jorge Joseph José Joshua Joyce Juan Judith
Julia Julie Julien Jürgen Karen Karin Karl Katharina Katherine Kathleen Keith Kelly Kenneth Kevin Kimberly Klaus Kyle
Larry Laura Lauren Laurent Léa Linda Lisa Louis Louise Lucas Lucía Luis Lukas Madison Manfred Manuel Manuela Margaret
Maria María Marie Marion Martha Martin Mary Matthew Matthias Maximilian Megan Melissa Michael Michel Michelle Miguel
Mohamed Mohammed Monica Monika Monique Nancy Natalie Nathalie Nathan Nicholas Nicolas Nicole Noah Olivia Olivier Oliver
Pablo Pamela Patricia Patrick Paul Paula Pedro Peter Petra Philip Philippe Pierre Pilar Rachel Rafael Ralf Ralph Raymond
Rebecca Renate Richard Robert Roger Ronald Rosa Roy Russell Ruth Ryan Sabine Samantha Samuel Sandra Sara Sarah Scott
Sebastian Sergio Sharon Shirley Simon Sofía Sophia Sophie Stefan Stephan Stephanie Stephen Steven Susan Susanne Sylvie
Teresa Theresa Thierry Thomas Timothy Tyler Ursula Uwe Valérie Victoria Vincent Virginia Walter Wayne William Wolfgang
Yolanda Yusuf Zachary""".split()
_FIRST = f"(?:{'|'.join(FIRST_NAMES)})"
_TITLES = (r"(?:(?:mr|mrs|ms|dr|prof|mme|sra?)\.?|miss|herrn?|frau|monsieur|madame|señora?|dear|name\x20is|name:|m'appelle"
           r"|ich\x20heiße|me\x20llamo)\x20")
# Stand after a title or "Dear" without being a name.
_ADDRESSED = (r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Mme|Sra?|Herrn?|Frau|Monsieur|Madame|Señora?|Sirs?|Madam|Customers?|All|Team|Friends?"
              r"|Editors?|Colleagues?|Readers?|Doktor|Doctor|Professor|Professeur|Präsident|President|Minister)(?!\p{L})")
_FAMILY = r"(?:\x20\p{Lu}\.|\x20(?:(?:van|von|de|del|der|den|di|da|la|le|el|al|bin)\x20){0,2}\p{Lu}[\p{L}'’-]+)"
NAME = Clues(
    "name",
    rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}_@-])(?:{_FIRST}(?:-\p{{Lu}}\p{{L}}+)?{_FAMILY}{{1,3}}"
    rf"|(?<=(?i:(?<!\p{{L}}){_TITLES}))(?!{_ADDRESSED})\p{{Lu}}[\p{{L}}'’-]+{_FAMILY}{{0,3}})",
    (rf"^{_FIRST}(?!\p{{L}})",
     r"\x20(?:Street|Avenue|Road|Square|Park|Station|Beach|Falls|Lake|Island|Islands|County|University|College|School|Airport"
     r"|Hospital|Foundation|Prize|Award|Inc|Ltd|GmbH|Day)$"),
    (rf"(?<!\p{{L}}){_TITLES}$", r"(?<!\p{L})(?:saint|st\.?|sankt|named\x20after|(?:file|user|host|domain)\x20?name:?)\x20$"),
    (r"^\p{Lu}[\p{Ll}'’-]+(?:\x20\p{Lu}\.)?\x20[\p{Ll}\x20]*\p{Lu}[\p{L}'’-]+$", r"^[\p{Lu}\x20]{3,}$"))

_DIGITS = r"\(?[0-9]++\)?+(?:(?:\x20?[./-]\x20?|\x20)\(?[0-9]++\)?+)*+"
_IBAN = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?"
_INSURED = r"[A-Z]{2}(?:\x20?[0-9]{2}){3}\x20?[A-D]"
NUMBER = Clues(
    "number",
    rf"(?=[A-Z0-9(])(?<![\p{{L}}\p{{N}}+.,_/-])(?:(?:{_IBAN}|{_INSURED})(?![\p{{L}}\p{{N}}])"
    rf"|(?=[A-Z]{{0,2}}[0-9(][0-9\x20()./-]{{5}})[A-Z]{{0,2}}{_DIGITS}(?:-?[A-Z])?(?![\p{{L}}\p{{N}}]))",
    (rf"^(?:{_IBAN}|{_INSURED}|[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}|\(?[2-9][0-9]{{2}}\)?[\x20.-][0-9]{{3}}[\x20.-][0-9]{{4}}"
     r"|0[1-9](?:[\x20.-][0-9]{2}){4}|\(?0[1-9][0-9]{1,4}\)?\x20?[\x20/-]\x20?[0-9]{3,}(?:[\x20-][0-9]+)*|[0-9]{8}-?[A-Z])$",
     r"^(?:[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{1,4}|[0-9]{1,3}(?:[\x20.][0-9]{3})+|[0-9]+(?:\.[0-9]+){3,}"
     r"|(?:1[5-9]|20)[0-9]{2}\x20?[\x20/-]\x20?(?:1[5-9]|20)[0-9]{2}|97[89][\x20-]?[0-9].*)$"),
    (r"(?<!\p{L})(?:tele(?:ph|f)on[eo]?|téléphone|teléfono|tel|phone|mobile|móvil|handy|portable|cell|fax|call|ring|text|whatsapp"
     r"|ssn|security|insurance|passport|passeport|pasaporte|reisepass|ausweis|national\x20id|identity|tax|steuer|dni|nie|nif"
     r"|account|acct|iban|konto|kontonummer|compte|cuenta|licen[cs]e|patient|sort\x20code)(?!\p{L})[^0-9.!?;]{0,14}[.:]?\x20?$",
     r"(?<!\p{L})(?:isbn|issn|doi|order|invoice|version|page|pages|pp|total|price|year|years|since)(?!\p{L})[^0-9]{0,6}$|[$€£]\x20?$"),
    (r"^[^0-9]*(?:[0-9][^0-9]*){9,15}$", r"^[^0-9]*(?:[0-9][^0-9]*){1,5}$|^[^0-9]*([0-9])(?:[^0-9]*\1)+$"))

_PLACE = r"(?:,?\x20(?:[A-Z]{2}\x20)?[0-9]{5}(?:-[0-9]{4})?(?:\x20\p{Lu}[\p{L}-]+)?)"
_TOWN = rf"(?:(?:,\x20\p{{Lu}}[\p{{L}}-]+(?:\x20\p{{Lu}}[\p{{L}}-]+)?)?,?{_PLACE})?"
_OF = r"(?:(?:de|du|des|del|la|las|los|le|les)\x20|d'|l')"
_ENGLISH = (r"[0-9]{1,5}[A-Za-z]?\x20(?:\p{Lu}[\p{L}'.-]*\x20|[0-9]{1,3}(?:st|nd|rd|th)\x20){1,4}?(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln"
            r"|Drive|Dr|Boulevard|Blvd|Court|Ct|Square|Way|Place|Close|Terrace|Crescent)(?!\p{L})(?:,?\x20(?:Apt|Unit|Suite|Flat)\.?\x20\w+)?")
_FRENCH = (rf"[0-9]{{1,4}}(?:\x20(?:bis|ter))?,?\x20(?:rue|avenue|boulevard|place|chemin|allée|impasse|quai|route)\x20{_OF}{{0,2}}"
           r"\p{Lu}[\p{L}'-]+(?:\x20\p{Lu}[\p{L}'-]+){0,3}")
_GERMAN = r"\p{Lu}[\p{L}-]+(?:straße|strasse|str\.|platz|allee|gasse|weg|ring|damm|ufer)\x20[0-9]{1,4}\x20?[a-z]?(?![\p{L}\p{N}])"
_SPANISH = (rf"(?:Calle|C/|Avenida|Avda\.|Plaza|Paseo|Camino)\x20{_OF}{{0,2}}\p{{Lu}}\p{{L}}+(?:\x20{_OF}{{0,2}}\p{{Lu}}\p{{L}}+){{0,3}}"
            r",?\x20(?:n[º°.]\x20?)?[0-9]{1,4}(?![\p{L}\p{N}])")
ADDRESS = Clues(
    "address",
    rf"(?=[\p{{Lu}}0-9])(?<![\p{{L}}\p{{N}}.,_/-])(?:{_ENGLISH}|{_FRENCH}|{_SPANISH}|{_GERMAN}){_TOWN}",
    (rf"{_PLACE}$|^[0-9]|^(?:Calle|C/|Av)|(?:straße|strasse|str\.|gasse|allee)\x20[0-9]", r"^(?:1[5-9]|20)[0-9]{2}\x20[^0-9]*$"),
    (r"(?<!\p{L})(?:address|live[sd]?|living|resid(?:es?|ing)|ship|shipped|deliver|delivered|send|sent|home|wohnt|wohne|wohnhaft"
     r"|anschrift|adresse|habite|domicili(?:o|é|ée)|dirección|vivo|vive)(?!\p{L})[^0-9.!?;]{0,12}$",
     r"(?<!\p{L})(?:in|since|until|from|of|by|about|the)\x20$"),
    (_PLACE + "$", r"^0"))

_PASSWORD = r"(?:password|passwd|pwd|passphrase|passcode|passwort|kennwort|contraseña|mot\x20de\x20passe|pin|login\x20code)"
_GIVEN = r"\x20?(?:[:=]|is|ist|est|es)[\x20\"'`“„«]{0,3}"
# Said of passwords instead of giving one.
_TOLD = (r"(?:required|optional|incorrect|wrong|invalid|protected|expired|missing|empty|none|null|true|false|must|your|this|that|the"
         r"|not|stored|hashed|sent|needed|reset|weak|strong|should|enter|forgotten|x+|[*•.]+)")
PASSWORD = Clues(
    "secret",
    rf"(?<=[\x20:=\"'`“„«])(?<=[:=st][\x20\"'`“„«]{{0,3}})(?<=(?i:(?<!\p{{L}}){_PASSWORD}{_GIVEN}))(?!(?i:{_TOLD})(?![^\s.,;:!?\"']))"
    r"[^\s\"'`“”„«»<>]{3,63}[^\s\"'`“”„«»<>.,;:!?)]",
    (r"[0-9]|\p{L}[^\p{L}.,'’-]+\p{L}|\p{Ll}\p{Lu}", r"^\$?\{|^[a-z_.]+\("),
    (r"[:=][\x20\"'`“„«]{0,3}$|[\"'`“„«]$", r"\p{L}\?\x20$"),
    (r"^(?=.*[0-9])(?=.*\p{L})", r"^(.)\1+$"))

CLUES = {"password": PASSWORD, "number": NUMBER, "address": ADDRESS, "name": NAME}
