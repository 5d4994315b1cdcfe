"""Detection rules for licenses and other terms of use, matched against lowercase, single-space-separated text.

Each rule has the format ``label | keyword | pattern``. The pattern matches whole words and is only evaluated
on texts containing the keyword, so every match must include it. Uppercase names expand via `PATTERN_MACROS`.
"""

PATTERN_MACROS = {
    "LICENSED": "licen[sc]ed",
    "LICENSE": "licen[sc]e",
    "FSF": "( as published by the free software foundation)?( either)?",
    "GRANTED": "permission is hereby granted free of charge to any person",
    "NOT": "(not|no longer|never) (licen[sc]ed|released|distributed|available)",
    "CC": "(creative commons )?",
    "GNU": "(gnu )?",
    "V": "(version |ver |v ?)?",
}

# Machine-readable SPDX license identifiers.
SPDX_TAG_RULES = r"""
0bsd | spdx | spdx license identifier 0bsd
agpl-3.0 | spdx | spdx license identifier agpl 3 0( only| or later)?
apache-2.0 | spdx | spdx license identifier apache 2 0
artistic-2.0 | spdx | spdx license identifier artistic 2 0
bsd-2-clause | spdx | spdx license identifier bsd 2 clause
bsd-3-clause | spdx | spdx license identifier bsd 3 clause
bsd-4-clause | spdx | spdx license identifier bsd 4 clause
bsl-1.0 | spdx | spdx license identifier bsl 1 0
busl-1.1 | spdx | spdx license identifier busl 1 1
cc-by | spdx | spdx license identifier cc by \d \d
cc-by-nc | spdx | spdx license identifier cc by nc \d \d
cc-by-nc-nd | spdx | spdx license identifier cc by nc nd \d \d
cc-by-nc-sa | spdx | spdx license identifier cc by nc sa \d \d
cc-by-nd | spdx | spdx license identifier cc by nd \d \d
cc-by-sa | spdx | spdx license identifier cc by sa \d \d
cc0 | spdx | spdx license identifier cc0 1 0
cddl | spdx | spdx license identifier cddl 1 [01]
epl-1.0 | spdx | spdx license identifier epl 1 0
epl-2.0 | spdx | spdx license identifier epl 2 0
eupl | spdx | spdx license identifier eupl 1 [012]
gfdl | spdx | spdx license identifier gfdl 1 [123]
gpl-2.0 | spdx | spdx license identifier gpl 2 0( only| or later)?
gpl-3.0 | spdx | spdx license identifier gpl 3 0( only| or later)?
isc | spdx | spdx license identifier isc
lgpl-2.1 | spdx | spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0 | spdx | spdx license identifier lgpl 3 0( only| or later)?
mit-0 | spdx | spdx license identifier mit 0
mit | spdx | spdx license identifier mit
mpl-2.0 | spdx | spdx license identifier mpl 2 0
ofl | spdx | spdx license identifier ofl 1 [01]
postgresql | spdx | spdx license identifier postgresql
unlicense | spdx | spdx license identifier unlicense
zlib | spdx | spdx license identifier zlib
other-spdx | spdx | spdx license identifier \S+
"""

# Statements that a license does not apply. These unlabelled rules suppress the license names they contain.
NEGATION_RULES = r"""
- | under | NOT under( the| a| an)?( \S+){1,5}? LICENSE( V\d( \d)?)?
- | gpl | NOT under( the)? GNU[al]?gpl( ?V\d( \d)?)?
- | public domain | (not|never)( yet| been)? (released|placed|dedicated) (in|into|to) the public domain
- | compatible with | (in)?compatible with the GNU([al]?gpl|general public LICENSE)( ?V\d( \d)?)?
"""

# Clauses quoted from the license texts.
CLAUSE_RULES = r"""
0bsd | with or without fee | software for any purpose with or without fee is hereby granted the software is provided
afl | academic free | this academic free LICENSE the LICENSE applies to any original work of authorship
agpl-3.0 | network interaction | remote network interaction use with the gnu general public LICENSE
apache-1.1 | apache software | this product includes software developed by the apache software foundation
apache-2.0 | contributor license | apache software foundation( asf)? under one or more contributor license agreements
apache-2.0 | sections 1 through 9 | for use reproduction and distribution as defined by sections 1 through 9
artistic | artistic control | copyright holder maintains some semblance of artistic control
artistic-2.0 | artistic control | copyright holder maintains some artistic control over the development
beerware | buy me a beer | you think this stuff is worth it you can buy me a beer in return
blueoak | as much permission | gives everyone as much permission to work with this software as possible
bsd | source and binary | redistribution and use in source and binary forms with or without modifications?
bsd-3-clause | endorse or promote | neither the names? of( \S+){1,14} may be used to endorse or promote products
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software
bsl-1.0 | person or organization | GRANTED or organization obtaining a copy of the software
busl-1.1 | non production use | redistribute and make non production use of the licensed work
cc0 | neighboring rights | has waived all copyright and related or neighboring rights
cecill | cecill | this software is governed by the cecill( [bc])? LICENSE under french law
commons-clause | right to sell | the LICENSE does not grant to you the right to sell the software
elastic-2.0 | hosted or managed | you may not provide the software to third parties as a hosted or managed service
epl | accompanying program | the accompanying program is provided under the terms of this eclipse public LICENSE
fsf-permissive | without royalty | with or without modification are permitted in any medium without royalty
fsf-permissive | unlimited permission | gives unlimited permission to copy (and or distribute|distribute and modify) it
gfdl | invariant sections | with no invariant sections (with )?no front cover texts and (with )?no back cover texts
gpl-2.0 | by contrast | freedom to share and change it by contrast the gnu general public license is intended
gpl-3.0 | free copyleft | the gnu general public license is a free copyleft license for software and other kinds
hpnd | and without fee | distribute this software and its documentation for any purpose and without fee
isc | with or without fee | software for any purpose with or without fee is hereby granted provided that
json | good not evil | the software shall be used for good not evil
lgpl-2.1 | specially designated | the lesser general public license applies to some specially designated software
lgpl-3.0 | incorporates the | incorporates the terms and conditions of version 3 of the gnu general public license
lppl | latex project | may be distributed and or modified under the conditions of the latex project public LICENSE
mit | free of charge | GRANTED obtaining a copy
mit | substantial portions | this permission notice shall be included in all copies or substantial portions
mpl-1.1 | contents of this file | the contents of this file are subject to the mozilla public LICENSE V1 1
mpl-2.0 | source code form | this source code form is subject to the terms of the mozilla public LICENSE V2 0
ncsa | deal with the software | to deal with the software without restriction including without limitation
odbl | this database | intended to allow users to freely share modify and use this database
ofl | font software | GRANTED obtaining a copy of the font software
ogl | public sector | contains public sector information LICENSED under the open government LICENSE
openssl | openssl project | this product includes software developed by the openssl project
postgresql | written agreement | for any purpose without fee and without a written agreement is hereby granted
psf | python software | this LICENSE agreement is between the python software foundation
sspl | service source code | you must make the service source code available via network download
unicode | unicode data files | GRANTED obtaining a copy of the unicode data files
unlicense | unencumbered | this is free and unencumbered software released into the public domain
w3c | licensee agree | by obtaining (using )?and or copying this work you the licensee agree that you have read
zlib | misrepresented | the origin of this software must not be misrepresented
"""

# License URLs.
URL_RULES = r"""
agpl | gnu org | gnu org licenses agpl
apache-2.0 | apache org | apache org licenses license 2 0
apache-2.0 | opensource org | opensource org licenses? apache 2 0
artistic-2.0 | perlfoundation | perlfoundation org artistic license 2 ?0
bsd-2-clause | opensource org | opensource org licenses? bsd 2 clause
bsd-3-clause | opensource org | opensource org licenses? bsd 3 clause
bsl-1.0 | boost org | boost org license 1 0
cc-by | creativecommons | creativecommons org licenses by \d \d
cc-by-nc | creativecommons | creativecommons org licenses by nc \d \d
cc-by-nc-nd | creativecommons | creativecommons org licenses by (nc nd|nd nc)
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa
cc-by-nd | creativecommons | creativecommons org licenses by nd \d \d
cc-by-sa | creativecommons | creativecommons org licenses by sa
cc0 | creativecommons | creativecommons org publicdomain zero
cecill | cecill info | cecill info licences
epl-1.0 | eclipse org | eclipse org legal epl v10
epl-2.0 | eclipse org | eclipse org legal epl (2 0|v20)
gfdl | gnu org | gnu org (licenses|copyleft) fdl
gpl | gnu org | gnu org (licenses|copyleft) gpl (html|txt)
gpl-2.0 | gnu org | gnu org licenses (old licenses )?gpl 2 0
gpl-3.0 | gnu org | gnu org licenses gpl 3 0
isc | opensource org | opensource org licenses? isc
lgpl | gnu org | gnu org (licenses lgpl|copyleft lesser) (html|txt)
mit | opensource org | opensource org licenses? mit
mpl-2.0 | mozilla org | mozilla org (en us )?mpl 2 0
odbl | opendatacommons | opendatacommons org licenses odbl
odc-by | opendatacommons | opendatacommons org licenses by
ofl | sil org | scripts sil org ofl
ogl | nationalarchives | nationalarchives gov uk doc open government licence
pddl | opendatacommons | opendatacommons org licenses pddl
public-domain | creativecommons | creativecommons org publicdomain mark
unlicense | unlicense org | unlicense org
wtfpl | wtfpl net | wtfpl net
"""

# License names that specify a version or variant.
VERSIONED_NAME_RULES = r"""
agpl-3.0 | affero | GNUaffero general public LICENSEFSF V3( 0)?
agpl-3.0 | agpl | GNUagpl ?V3( 0)?
lgpl-2.0 | library general | GNUlibrary general public LICENSEFSF V2( 0)?
lgpl-2.1 | lesser general | GNUlesser general public LICENSEFSF V2 1
lgpl-2.1 | lgpl | GNUlgpl ?V2 1
lgpl-3.0 | lesser general | GNUlesser general public LICENSEFSF V3( 0)?
lgpl-3.0 | lgpl | GNUlgpl ?V3( 0)?
gpl-1.0 | general public | GNUgeneral public LICENSEFSF version 1( 0)?
gpl-2.0 | general public | GNUgeneral public LICENSEFSF V2( 0)?
gpl-2.0 | general public | version 2 of the gnu general public LICENSE
gpl-2.0 | gpl | GNUgpl ?V2( 0)?
gpl-3.0 | general public | GNUgeneral public LICENSEFSF V3( 0)?
gpl-3.0 | general public | version 3 of the gnu general public LICENSE
gpl-3.0 | gpl | GNUgpl ?V3( 0)?
apache-1.1 | apache | apache (software )?LICENSE V1 1
apache-2.0 | apache | apache (software )?LICENSE V2( 0)?
apache-2.0 | apache | apache V2( 0)? (LICENSE|LICENSED)
apache-2.0 | apache | (under|LICENSE)( the)? apache V2( 0)?
artistic-2.0 | artistic | artistic LICENSE V2( 0)?
0bsd | zero clause | (bsd zero clause|zero clause bsd)( LICENSE)?
bsd-2-clause | clause | (bsd (2|two) clause|(2|two) clause bsd)( LICENSE)?
bsd-2-clause | bsd licen | (simplified |free)bsd LICENSE
bsd-3-clause | clause | (bsd (3|three) clause|(3|three) clause bsd)( LICENSE)?
bsd-3-clause | bsd licen | (new|modified|revised) bsd LICENSE
bsd-4-clause | clause | (bsd (4|four) clause|(4|four) clause bsd)( LICENSE)?
bsd-4-clause | bsd licen | (original|old) bsd LICENSE
cc-by-nc-nd | cc by nc nd | cc by nc nd( \d \d)?
cc-by-nc-nd | attribution non | CCattribution non ?commercial no ?deriv(s|atives|ative works)
cc-by-nc-nd | namensnennung | CCnamensnennung nicht ?kommerziell keine ?bearbeitung(en)?
cc-by-nc-nd | attribution pas | CCattribution pas d( |’)utilisation commerciale pas de modification
cc-by-nc-nd | comercial | CC(atribución|reconocimiento) no ?comercial sin ?(obra ?)?derivadas?
cc-by-nc-sa | cc by nc sa | cc by nc sa( \d \d)?
cc-by-nc-sa | attribution non | CCattribution non ?commercial share ?alike
cc-by-nc-sa | namensnennung | CCnamensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc-sa | attribution pas | CCattribution pas d( |’)utilisation commerciale partage dans les mêmes conditions
cc-by-nc-sa | comercial | CC(atribución|reconocimiento) no ?comercial compartir ?igual
cc-by-nc | cc by nc | cc by nc( \d \d)?
cc-by-nc | attribution non | CCattribution non ?commercial
cc-by-nc | namensnennung | CCnamensnennung nicht ?kommerziell
cc-by-nc | attribution pas | CCattribution pas d( |’)utilisation commerciale
cc-by-nc | comercial | CC(atribución|reconocimiento) no ?comercial
cc-by-nd | cc by nd | cc by nd( \d \d)?
cc-by-nd | attribution no | CCattribution no ?deriv(s|atives|ative works)
cc-by-nd | namensnennung | CCnamensnennung keine ?bearbeitung(en)?
cc-by-nd | attribution pas | CCattribution pas de modification
cc-by-nd | derivada | CC(atribución|reconocimiento) sin ?(obra ?)?derivadas?
cc-by-sa | cc by sa | cc by sa( \d \d)?
cc-by-sa | attribution share | CCattribution share ?alike
cc-by-sa | namensnennung | CCnamensnennung weitergabe unter gleichen bedingungen
cc-by-sa | attribution partage | CCattribution partage dans les mêmes conditions
cc-by-sa | compartir | CC(atribución|reconocimiento) compartir ?igual
cc-by | cc by | cc by \d \d
cc-by | creative commons | creative commons (attribution|namensnennung|atribución|reconocimiento|paternité)
cc0 | cc0 | cc0 (1 0( universal)?|LICENSE|public domain( dedication)?)
cc0 | zero | (creative commons|cc) zero
cdla-permissive | permissive | (cdla|community data LICENSE agreement) permissive
cdla-sharing | sharing | (cdla|community data LICENSE agreement) sharing
elastic-2.0 | elastic licen | elastic LICENSE V2( 0)?
epl-1.0 | eclipse public | eclipse public LICENSE V1 0
epl-2.0 | eclipse public | eclipse public LICENSE V2 0
mit-0 | mit no attribution | mit no attribution( LICENSE)?
mpl-1.1 | mozilla public | mozilla public LICENSE V1 1
mpl-2.0 | mozilla public | mozilla public LICENSE V2( 0)?
mpl-2.0 | mpl 2 0 | mpl 2 0
polyform-nc | polyform | polyform noncommercial( LICENSE)?
"""

# Names of licenses or license families.
NAME_RULES = r"""
agpl | affero | GNUaffero (general public LICENSE|gpl)
agpl | agpl | GNUagpl
lgpl | general public | GNU(lesser|library) general public LICENSE
lgpl | lgpl | GNUlgpl
gpl | general public | GNUgeneral public LICENSE
gpl | gpl | gnu gpl|gpl (LICENSE|LICENSED)
gpl | licence publique | licence publique générale( gnu)?
gpl | pública general | licencia pública general( de)? gnu
afl | academic free | academic free LICENSE
apache | apache | apache (software )?LICENSE
apache | apache | apache lizenz|licen(ce|cia) apache
apsl | apple public | apple public source LICENSE
artistic | artistic licen | (perl|clarified) artistic LICENSE
beerware | beer | beer ?ware LICENSE
blueoak | blue oak | blue oak model LICENSE
bsd | bsd | bsd( style| like)? (LICENSE|LICENSED|lizenz)
bsl-1.0 | boost software | boost software LICENSE
busl-1.1 | business source | business source LICENSE
cc-by | cc by | cc by
cddl | common development | common development and distribution LICENSE
cecill | cecill | licence cecill|cecill( [bc])? LICENSE
commons-clause | commons clause | commons clause
cpal | common public | common public attribution LICENSE
cpl | common public | common public LICENSE
cpol | code project | code project open LICENSE
dl-de | datenlizenz | datenlizenz deutschland
ecl | educational community | educational community LICENSE
epl | eclipse public | eclipse public LICENSE
etalab | licence ouverte | licence ouverte
eupl | european union | european union public LICENSE
eupl | eupl | eupl V1 [012]
free-art | art li | free art LICENSE|licence art libre
ftl | freetype | freetype (project )?LICENSE
gfdl | free documentation | GNUfree documentation LICENSE
gfdl | fdl | gfdl|gnu fdl
gutenberg | gutenberg | project gutenberg( tm)? LICENSE
ipl | ibm public | ibm public LICENSE
isc | isc licen | isc (LICENSE|LICENSED)
lppl | latex project | latex project public LICENSE
mit | licen | mit( style| x11| expat)? (LICENSE|LICENSED)
mit | licen | (expat|x11) LICENSE|licen(ce|cia) mit
mpl | mozilla public | mozilla public LICENSE
ms-pl | microsoft public | microsoft public LICENSE
ms-rl | microsoft reciprocal | microsoft reciprocal LICENSE
mulan | mulan | mulan (permissive software LICENSE|psl)
ncsa | ncsa | ncsa open source LICENSE
nposl | open software | non profit open software LICENSE
odbl | open database | (open data commons )?open database LICENSE
odbl | odbl | odbl
odc-by | open data commons | open data commons attribution LICENSE
ofl | open font | (sil )?open font LICENSE
ogl | open government | open government LICENSE
open-game | open gam | open gam(e|ing) LICENSE
open-publication | open publication | open publication LICENSE
openldap | openldap | openldap public LICENSE
openrail | rail | open ?rail( m)? LICENSE|creativeml open ?rail
openssl | openssl licen | openssl LICENSE
osl | open software | open software LICENSE
pddl | dedication and | public domain dedication and LICENSE
php | php licen | php LICENSE
postgresql | postgresql licen | postgresql LICENSE
psf | python software | python software foundation LICENSE
qpl | q public | q public LICENSE
ruby | ruby licen | ruby LICENSE
sleepycat | sleepycat | sleepycat (public )?LICENSE
sspl | server side | server side public LICENSE
unlicense | unlicense | the unlicense
upl | universal permissive | universal permissive LICENSE
vim | vim licen | vim LICENSE
w3c | w3c | w3c (software|document)( and document| notice and)? LICENSE
wtfpl | wtfpl | wtfpl
zlib | zlib | zlib( libpng)? LICENSE
zpl | zope public | zope public LICENSE
"""

# Notices that reserve or waive rights without naming a license.
NOTICE_RULES = r"""
all-rights-reserved | rights reserved | all rights reserved
all-rights-reserved | vorbehalten | alle rechte vorbehalten
all-rights-reserved | tous droits | tous droits r[ée]serv[ée]s
all-rights-reserved | derechos | todos los derechos reservados|reservados todos los derechos
all-rights-reserved | diritti | tutti i diritti( sono)? riservati
all-rights-reserved | direitos | todos os direitos reservados
all-rights-reserved | voorbehouden | alle rechten voorbehouden
all-rights-reserved | may be reproduced | no part of this \S+ may be reproduced
creative-commons | creative commons | creative commons
creative-commons | rights reserved | some rights reserved
eula | end user | end user LICENSE agreement
no-training | not be used | not be used (to train|for training)( \S+){0,3} (ai|artificial intelligence|machine learning)
no-training | data mining | text and data mining( \S+){0,4} (prohibited|reserved|not permitted)
no-redistribution | distribut | (do|may|must) not (be )?(copy or |copied or )?(re)?distributed? without permission
no-redistribution | unauthori | unauthori[sz]ed (copying|reproduction|distribution)( \S+){0,8} prohibited
non-commercial | commercial | for (personal (and |or )?)?non ?commercial (use|purposes) only
non-commercial | purposes only | for (research|academic|educational) purposes only
proprietary | proprietary | proprietary and confidential|confidential and proprietary
public-domain | public domain | (released|placed|dedicated|is|are) (in|into|to) the public domain
public-domain | gemeinfrei | ist gemeinfrei
public-domain | domaine public | (est|placé|placée) dans le domaine public
public-domain | dominio público | (es de|está en el) dominio público
"""

# (rule table, match confidence) pairs, from highest to lowest priority.
TIERS = (
    (SPDX_TAG_RULES, 0.99),
    (NEGATION_RULES, 0.0),
    (CLAUSE_RULES, 0.95),
    (URL_RULES, 0.9),
    (VERSIONED_NAME_RULES, 0.85),
    (NAME_RULES, 0.7),
    (NOTICE_RULES, 0.5),
)

# Literal phrases reported at every occurrence, independently of the rule matches.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
