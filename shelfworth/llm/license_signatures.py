"""License detection signatures: regex patterns for license names, URLs and distinctive license text.

Patterns match normalized text (lowercase words separated by single spaces), so "v2.0" is written ``v2 0``. Labels
follow SPDX identifiers, in lowercase; a label without a version denotes a license family.
"""

from __future__ import annotations

from dataclasses import dataclass

# Confidence score per evidence type, ordered from lowest to highest priority.
EVIDENCE_SCORES = {
    "phrase": 0.5,
    "family": 0.6,
    "name": 0.85,
    "link": 0.9,
    "text": 0.95,
    "tag": 1.0,
    "denial": 0.0,
}


@dataclass(frozen=True)
class Signature:
    """A regex ``pattern`` that detects the license ``label``. Every match must contain the word ``keyword``."""

    label: str | None
    evidence: str
    keyword: str
    pattern: str

    @property
    def priority(self) -> int:
        return list(EVIDENCE_SCORES).index(self.evidence)

    @property
    def score(self) -> float:
        return EVIDENCE_SCORES[self.evidence]


# Uppercase placeholders in a pattern expand to these regex fragments.
_PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "VERSION": "(?:version |ver |v ?)?",
    "BY_FSF": "(?:as published by the free software foundation (?:inc )?)?(?:either )?",
    "OR_LATER": "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "NONCOMMERCIAL": "non ?commercial",
    "SHAREALIKE": "share ?alike",
    "NODERIVATIVES": "no ?deriv(?:s|atives|ative works)",
}

# Signatures grouped by evidence type. Columns: label, keyword, pattern.
_SIGNATURE_TABLE = {
    "phrase": r"""
cc-by             cc              cc by
gpl               general         general public license
reserved          reserved        all rights reserved
    """,
    "family": r"""
agpl              affero          (?:gnu )?affero (?:general public LICENSE|gpl)
agpl              agpl            (?:gnu )?agpl
lgpl              lesser          (?:gnu )?lesser (?:general public LICENSE|gpl)
lgpl              library         (?:gnu )?library general public LICENSE
lgpl              lgpl            (?:gnu )?lgpl
gpl               gnu             gnu (?:general )?public LICENSE
gpl               gpl             gnu gpl|under the gpl|gpl LICENSEd?
gpl               publique        licence publique générale(?: gnu)?
gpl               licencia        licencia pública general(?: de gnu| gnu)?
gfdl              gnu             gnu free documentation LICENSE
gfdl              gfdl            gfdl
gfdl              gnu             gnu lizenz für freie dokumentation
gfdl              gnu             licence de documentation libre gnu
gfdl              gnu             licencia de documentación libre de gnu
apache            apache          apache (?:software )?LICENSE
bsd               bsd             bsd (?:style |like )?LICENSEd?
mpl               mozilla         mozilla public LICENSE
epl               eclipse         eclipse public LICENSE
eupl              union           european union public LICENSE
cddl              distribution    common development and distribution LICENSE
artistic          artistic        perl artistic LICENSE|under the artistic LICENSE
cecill            cecill          cecill
ofl               font            (?:sil )?open font LICENSE
lppl              latex           latex project public LICENSE
ogl-uk            government      open government licence
creative-commons  commons         creative commons (?:LICENSE|lizenz)|(?:licence|licencia) creative commons
public-domain     domain          (?:released|placed|dedicated|put) (?:in|into|to) the public domain
public-domain     domain          (?:work|file|code|software|image|text) is (?:hereby )?in the public domain
public-domain     gemeinfrei      (?:ist|sind) gemeinfrei
public-domain     domaine         (?:est|placée?) dans le domaine public
public-domain     dominio         (?:es de|está en el) dominio público
reserved          vorbehalten     alle rechte vorbehalten
reserved          droits          tous droits r(?:é|e)serv(?:é|e)s
reserved          derechos        todos los derechos reservados|reservados todos los derechos
reserved          diritti         tutti i diritti (?:sono )?riservati
reserved          direitos        todos os direitos reservados
reserved          voorbehouden    alle rechten voorbehouden
reserved          prawa           wszelkie prawa zastrzeżone
some-reserved     reserved        some rights reserved
proprietary       proprietary     proprietary and confidential|confidential and proprietary
proprietary       agreement       end user LICENSE agreement
proprietary       prohibited      unauthori[sz]ed (?:copying|reproduction|use)(?: \S+){0,8} is (?:strictly )?prohibited
proprietary       reproduced      no part of this \S+ may be reproduced
proprietary       redistributed   may not be (?:\S+ ){0,6}or redistributed
proprietary       nachdruck       nachdruck (?:\S+ ){0,3}(?:verboten|nur mit genehmigung)
proprietary       interdite       reproduction (?:\S+ ){0,4}interdite
proprietary       prohibida       prohibida (?:su|la) reproducción
non-commercial    only            for (?:personal (?:and )?)?NONCOMMERCIAL (?:use|purposes) only
non-commercial    only            for (?:academic|research|educational) (?:use|purposes) only
no-ai-training    train           (?:may|must) not be used to train (?:ai|artificial intelligence|machine learning)
no-ai-training    mining          text and data mining (?:\S+ ){0,4}(?:prohibited|reserved)
    """,
    "name": r"""
agpl-3.0-or-later affero          (?:gnu )?affero general public LICENSE BY_FSFVERSION3(?: 0)? OR_LATER
agpl-3.0          affero          (?:gnu )?affero general public LICENSE BY_FSFVERSION3(?: 0)?
agpl-3.0          agpl            (?:gnu )?agpl VERSION3(?: 0)?
agpl-3.0          agplv3          agplv3
lgpl-3.0-or-later lesser          (?:gnu )?lesser general public LICENSE BY_FSFVERSION3(?: 0)? OR_LATER
lgpl-3.0          lesser          (?:gnu )?lesser general public LICENSE BY_FSFVERSION3(?: 0)?
lgpl-3.0          lgpl            (?:gnu )?lgpl VERSION3(?: 0)?
lgpl-3.0          lgplv3          lgplv3
lgpl-2.1-or-later lesser          (?:gnu )?lesser general public LICENSE BY_FSFVERSION2 1 OR_LATER
lgpl-2.1          lesser          (?:gnu )?lesser general public LICENSE BY_FSFVERSION2 1
lgpl-2.1          lgpl            (?:gnu )?lgpl VERSION2 1
lgpl-2.1          lgplv2          lgplv2 1
lgpl-2.0-or-later general         (?:gnu )?(?:library|lesser) general public LICENSE BY_FSFVERSION2(?: 0)? OR_LATER
lgpl-2.0          general         (?:gnu )?(?:library|lesser) general public LICENSE BY_FSFVERSION2(?: 0)?
gpl-3.0-or-later  general         (?:gnu )?general public LICENSE BY_FSFVERSION3(?: 0)? OR_LATER
gpl-3.0-or-later  gpl             (?:gnu )?gpl VERSION3(?: 0)? OR_LATER
gpl-3.0-or-later  gplv3           gplv3 OR_LATER
gpl-3.0           general         (?:gnu )?general public LICENSE BY_FSFVERSION3(?: 0)?
gpl-3.0           general         version 3 of the gnu general public LICENSE
gpl-3.0           gpl             (?:gnu )?gpl VERSION3(?: 0)?
gpl-3.0           gplv3           gplv3
gpl-2.0-or-later  general         (?:gnu )?general public LICENSE BY_FSFVERSION2(?: 0)? OR_LATER
gpl-2.0-or-later  gpl             (?:gnu )?gpl VERSION2(?: 0)? OR_LATER
gpl-2.0-or-later  gplv2           gplv2 OR_LATER
gpl-2.0           general         (?:gnu )?general public LICENSE BY_FSFVERSION2(?: 0)?
gpl-2.0           general         version 2 of the gnu general public LICENSE
gpl-2.0           gpl             (?:gnu )?gpl VERSION2(?: 0)?
gpl-2.0           gplv2           gplv2
gpl-1.0           general         (?:gnu )?general public LICENSE BY_FSFversion 1(?: 0)?
gfdl-1.3          gnu             gnu free documentation LICENSE VERSION1 3
gfdl-1.2          gnu             gnu free documentation LICENSE VERSION1 2
gfdl-1.1          gnu             gnu free documentation LICENSE VERSION1 1
apache-2.0        apache          apache (?:software )?LICENSE VERSION2(?: 0)?
apache-2.0        apache          apache VERSION2(?: 0)? (?:LICENSEd?|lizenz)
apache-2.0        apache          (?:under|LICENSE|licencia) apache VERSION2(?: 0)?
apache-1.1        apache          apache (?:software )?LICENSE VERSION1 1
mit-0             mit             mit no attribution|mit 0 LICENSE
mit               mit             mit (?:style |x11 |expat )?LICENSEd?
mit               mit             (?:LICENSEd|released|distributed|available) under (?:the )?mit(?! 0| no)(?: LICENSE)?
mit               mit             (?:sous licence|bajo (?:la )?licencia) mit|unter der mit lizenz
mit               expat           expat LICENSE
x11               x11             x11 LICENSE
isc               isc             isc LICENSEd?
0bsd              bsd             (?:bsd zero clause|zero clause bsd)(?: LICENSE)?
bsd-2-clause      bsd             (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: LICENSE)?
bsd-2-clause      bsd             simplified bsd LICENSE
bsd-2-clause      freebsd         freebsd LICENSE
bsd-3-clause      bsd             (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: LICENSE)?
bsd-3-clause      bsd             (?:new|modified|revised) bsd LICENSE
bsd-3-clause      eclipse         eclipse distribution LICENSE
bsd-4-clause      bsd             (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd) LICENSE
mpl-2.0           mozilla         mozilla public LICENSE VERSION2(?: 0)?
mpl-2.0           mpl             mpl VERSION2 0
mpl-1.1           mozilla         mozilla public LICENSE VERSION1 1
mpl-1.1           mpl             mpl VERSION1 1
npl-1.1           netscape        netscape public LICENSE VERSION1 1
epl-2.0           eclipse         eclipse public LICENSE VERSION2 0
epl-2.0           epl             epl VERSION2 0
epl-1.0           eclipse         eclipse public LICENSE VERSION1 0
epl-1.0           epl             epl VERSION1 0
cpl-1.0           common          common public LICENSE(?: VERSION1 0)?
ipl-1.0           ibm             ibm public LICENSE(?: VERSION1 0)?
cddl-1.1          distribution    common development and distribution LICENSE (?:cddl )?VERSION1 1
cddl-1.0          distribution    common development and distribution LICENSE (?:cddl )?VERSION1 0
cpal-1.0          attribution     common public attribution LICENSE
eupl-1.2          eupl            eupl VERSION1 2
eupl-1.2          union           european union public LICENSE VERSION1 2
eupl-1.1          eupl            eupl VERSION1 1
cecill-2.1        cecill          cecill (?:LICENSE )?VERSION2 1
cecill-b          cecill          cecill b
cecill-c          cecill          cecill c
artistic-2.0      artistic        artistic LICENSE VERSION2 0
artistic-1.0      artistic        artistic LICENSE VERSION1 0
afl-3.0           academic        academic free LICENSE (?:afl )?VERSION3 0
afl-2.1           academic        academic free LICENSE (?:afl )?VERSION2 1
osl-3.0           software        open software LICENSE (?:osl )?VERSION3 0
ecl-2.0           educational     educational community LICENSE VERSION2 0
bsl-1.0           boost           boost software LICENSE(?: VERSION1 0)?
zlib              zlib            zlib (?:libpng )?LICENSE
libpng            libpng          libpng LICENSE
openssl           openssl         openssl LICENSE
curl              curl            curl LICENSE
postgresql        postgresql      postgresql LICENSE
psf-2.0           python          python software foundation LICENSE
psf-2.0           psf             psf LICENSE(?: agreement)?
php-3.01          php             php LICENSE VERSION3 01|version 3 01 of the php LICENSE
ruby              ruby            ruby (?:s )?LICENSE
vim               vim             vim LICENSE
zpl-2.1           zope            zope public LICENSE (?:zpl )?VERSION2 1
ncsa              ncsa            ncsa open source LICENSE
upl-1.0           permissive      universal permissive LICENSE
blueoak-1.0.0     oak             blue oak model LICENSE
mulanpsl-2.0      mulan           mulan (?:psl|permissive software LICENSE) VERSION2
ms-pl             microsoft       microsoft public LICENSE
ms-rl             microsoft       microsoft reciprocal LICENSE
apsl-2.0          apple           apple public source LICENSE VERSION2 0
qpl-1.0           q               q public LICENSE
sleepycat         sleepycat       sleepycat (?:public )?LICENSE
oldap-2.8         openldap        openldap public LICENSE
w3c               w3c             w3c (?:software|document)(?: and document)?(?: notice and)? LICENSE
unicode           unicode         unicode (?:inc )?LICENSE(?: agreement| v3)?
ftl               freetype        freetype (?:project )?LICENSE
ofl-1.1           font            (?:sil )?open font LICENSE VERSION1 1
lppl-1.3c         latex           latex project public LICENSE (?:either )?VERSION1 3c?
nasa-1.3          nasa            nasa open source agreement
unlicense         unlicense       the unlicense
wtfpl             wtfpl           wtfpl
beerware          beer            beer ware LICENSE
sspl-1.0          server          server side public LICENSE
busl-1.1          business        business source LICENSE
elastic-2.0       elastic         elastic LICENSE VERSION2(?: 0)?
commons-clause    commons         commons clause(?: LICENSE condition)?
polyform-nc-1.0.0 polyform        polyform NONCOMMERCIAL(?: LICENSE)?
hippocratic       hippocratic     hippocratic LICENSE
openrail          openrail        (?:creativeml |bigscience |bigcode )?openrail(?: m)?
odbl-1.0          database        open database LICENSE
odbl-1.0          odbl            odbl
odc-by-1.0        commons         open data commons attribution LICENSE
pddl-1.0          dedication      public domain dedication and LICENSE
cdla-permissive   community       community data LICENSE agreement (?:\S+ )?permissive
cdla-sharing      community       community data LICENSE agreement (?:\S+ )?sharing
ogl-uk-3.0        government      open government licence VERSION3(?: 0)?
ogl-canada-2.0    government      open government licence (?:\S+ )?canada
etalab-2.0        ouverte         licence ouverte (?:open licence )?(?:etalab |VERSION)2 0
dl-de-by-2.0      datenlizenz     datenlizenz deutschland (?:\S+ )?namensnennung
dl-de-zero-2.0    datenlizenz     datenlizenz deutschland (?:\S+ )?zero
cc0-1.0           cc0             cc0(?: 1 0)?(?: universal)?
cc0-1.0           zero            (?:creative commons|cc) zero
cc-pdm-1.0        mark            public domain mark(?: 1 0)?
cc-by-nc-nd-4.0   cc              cc by nc nd 4 0
cc-by-nc-nd-3.0   cc              cc by nc nd 3 0
cc-by-nc-nd       cc              cc by nc nd
cc-by-nc-sa-4.0   cc              cc by nc sa 4 0
cc-by-nc-sa-3.0   cc              cc by nc sa 3 0
cc-by-nc-sa       cc              cc by nc sa
cc-by-nc-4.0      cc              cc by nc 4 0
cc-by-nc-3.0      cc              cc by nc 3 0
cc-by-nc          cc              cc by nc
cc-by-nd-4.0      cc              cc by nd 4 0
cc-by-nd-3.0      cc              cc by nd 3 0
cc-by-nd          cc              cc by nd
cc-by-sa-4.0      cc              cc by sa 4 0
cc-by-sa-3.0      cc              cc by sa 3 0
cc-by-sa-2.5      cc              cc by sa 2 5
cc-by-sa-2.0      cc              cc by sa 2 0
cc-by-sa          cc              cc by sa
cc-by-4.0         cc              cc by 4 0
cc-by-3.0         cc              cc by 3 0
cc-by-2.5         cc              cc by 2 5
cc-by-2.0         cc              cc by 2 0
cc-by-nc-nd-4.0   attribution     (?:creative commons )?attribution NONCOMMERCIAL NODERIVATIVES 4 0
cc-by-nc-nd       attribution     (?:creative commons )?attribution NONCOMMERCIAL NODERIVATIVES
cc-by-nc-sa-4.0   attribution     (?:creative commons )?attribution NONCOMMERCIAL SHAREALIKE 4 0
cc-by-nc-sa       attribution     (?:creative commons )?attribution NONCOMMERCIAL SHAREALIKE
cc-by-nc-4.0      attribution     (?:creative commons )?attribution NONCOMMERCIAL 4 0
cc-by-nc          attribution     (?:creative commons )?attribution NONCOMMERCIAL
cc-by-nd-4.0      attribution     (?:creative commons )?attribution NODERIVATIVES 4 0
cc-by-nd          attribution     (?:creative commons )?attribution NODERIVATIVES
cc-by-sa-4.0      attribution     (?:creative commons )?attribution SHAREALIKE (?:LICENSE )?4 0
cc-by-sa-3.0      attribution     (?:creative commons )?attribution SHAREALIKE (?:LICENSE )?3 0
cc-by-sa          attribution     (?:creative commons )?attribution SHAREALIKE
cc-by-4.0         attribution     creative commons attribution (?:LICENSE )?4 0|attribution 4 0 international
cc-by-3.0         attribution     creative commons attribution (?:LICENSE )?3 0|attribution 3 0 unported
cc-by             attribution     creative commons attribution
cc-by-nc-nd       namensnennung   (?:creative commons )?namensnennung nicht ?kommerziell keine bearbeitung(?:en)?
cc-by-nc-sa       namensnennung   (?:creative commons )?namensnennung nicht ?kommerziell weitergabe unter gleichen
cc-by-nc          namensnennung   (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-nd          namensnennung   (?:creative commons )?namensnennung keine bearbeitung(?:en)?
cc-by-sa          namensnennung   (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by             namensnennung   creative commons namensnennung
cc-by-nc          commerciale     (?:creative commons )?attribution pas d(?: |’)utilisation commerciale
cc-by-nd          modification    (?:creative commons )?attribution pas de modification
cc-by-sa          partage         (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc          commons         creative commons (?:atribución|reconocimiento) no ?comercial
cc-by-nd          commons         creative commons (?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?
cc-by-sa          commons         creative commons (?:atribución|reconocimiento) compartir ?igual
cc-by             commons         creative commons (?:atribución|reconocimiento)
    """,
    "link": r"""
cc-by-nc-nd       creativecommons creativecommons org licenses by nc nd
cc-by-nc-sa       creativecommons creativecommons org licenses by nc sa
cc-by-nc          creativecommons creativecommons org licenses by nc
cc-by-nd          creativecommons creativecommons org licenses by nd
cc-by-sa          creativecommons creativecommons org licenses by sa
cc-by             creativecommons creativecommons org licenses by
cc0-1.0           creativecommons creativecommons org publicdomain zero
cc-pdm-1.0        creativecommons creativecommons org publicdomain mark
apache-2.0        apache          (?:apache org licenses license|opensource org licenses? apache) 2 0
agpl-3.0          gnu             gnu org licenses agpl(?: 3 0)?
lgpl-3.0          gnu             gnu org licenses lgpl 3 0
lgpl-2.1          gnu             gnu org licenses (?:old licenses )?lgpl 2 1
gpl-3.0           gnu             gnu org licenses gpl 3 0
gpl-2.0           gnu             gnu org licenses (?:old licenses )?gpl 2 0
gfdl              gnu             gnu org (?:licenses|copyleft) fdl
mit               mit             opensource org licenses? mit|mit license org
isc               opensource      opensource org licenses? isc
bsd-2-clause      opensource      opensource org licenses? bsd 2 clause
bsd-3-clause      opensource      opensource org licenses? bsd 3 clause
mpl-2.0           mozilla         mozilla org (?:en us )?mpl 2 0
epl-2.0           eclipse         eclipse org legal epl (?:2 0|v20)
epl-1.0           eclipse         eclipse org legal epl v10
bsl-1.0           boost           boost org license 1 0
ofl               sil             scripts sil org ofl
unlicense         unlicense       unlicense org
odbl-1.0          opendatacommons opendatacommons org licenses odbl
odc-by-1.0        opendatacommons opendatacommons org licenses by
pddl-1.0          opendatacommons opendatacommons org licenses pddl
    """,
    "text": r"""
mit               hereby          permission is hereby granted free of charge to any person obtaining a copy of this
bsl-1.0           hereby          hereby granted free of charge to any person or organization obtaining a copy
ofl-1.1           hereby          hereby granted free of charge to any person obtaining a copy of the font software
isc               fee             software for any purpose with or without fee is hereby granted provided that
0bsd              fee             software for any purpose with or without fee is hereby granted the software
postgresql        fee             for any purpose without fee and without a written agreement is hereby granted
bsd               redistribution  redistribution and use in source and binary forms with or without modification
bsd-3-clause      endorse         neither the name of (?:\S+ ){1,16}may be used to endorse or promote products
bsd-4-clause      advertising     all advertising materials mentioning features or use of this software must
zlib              misrepresented  the origin of this software must not be misrepresented
apache-2.0        asf             licensed to the apache software foundation asf under one or more contributor
mpl-2.0           mpl             if a copy of the mpl was not distributed with this file
unlicense         unencumbered    this is free and unencumbered software released into the public domain
json              evil            the software shall be used for good not evil
beerware          beer            you think this stuff is worth it you can buy me a beer
blessing          blessing        in place of a legal notice here is a blessing
openssl           openssl         includes software developed by the openssl project
fsfap             royalty         are permitted in any medium without royalty provided the copyright notice
artistic-1.0-perl perl            under the same terms as perl(?: 5)? itself
cc0-1.0           waived          (?:has|have) waived all copyright and related or neighbou?ring rights
    """,
    "denial": r"""
-                 domain          (?:not|never) (?:been )?(?:released |placed |put )?(?:in|into|to) the public domain
-                 under           (?:not|never|no longer) (?:licen[cs]ed|released|available) under (?:the |an? )?\S+
-                 with            (?:incompatible|not compatible) with the (?:gnu|[al]?gpl|apache|mit|mozilla)
    """,
}


def _expand_pattern(pattern: str) -> str:
    for macro, fragment in _PATTERN_MACROS.items():
        pattern = pattern.replace(macro, fragment)
    return pattern


def _build_signatures() -> tuple[Signature, ...]:
    """Parse the signature table and add an SPDX tag signature for each label with name or text evidence."""
    parsed = [
        Signature(
            None if label == "-" else label, evidence, keyword, _expand_pattern(pattern)
        )
        for evidence, rows in _SIGNATURE_TABLE.items()
        for label, keyword, pattern in (
            row.split(maxsplit=2) for row in rows.strip().splitlines()
        )
    ]
    labels = sorted(
        {
            signature.label
            for signature in parsed
            if signature.evidence in ("name", "text")
        }
    )
    normalized = (label.replace("-", " ").replace(".", " ") for label in labels)
    tags = (
        Signature(label, "tag", "spdx", f"spdx license identifier {words}")
        for label, words in zip(labels, normalized)
    )
    return (*parsed, *tags)


SIGNATURES = _build_signatures()
