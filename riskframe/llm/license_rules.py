"""Signature rules for licenses, in order of priority.

One rule per line: the label, then a regular expression over lower-case words with single
spaces between them, so ``GPL-3.0`` reads ``gpl 3 0``. The first word of a pattern is
plain text: it is the keyword by which texts are searched, and the rest must follow it.
Of two overlapping findings the earlier rule's wins, so verbatim grants come first, names with
a version next, and names alone and loose notices last. The numbers in brackets say how
surely a section's findings are licenses.
"""

from __future__ import annotations

RULES = r"""
[1.0] wording of the licenses themselves
mit: permission is hereby granted free of charge to any person obtaining a copy of this software
mit-0: permission is hereby granted free of charge to any person obtaining a copy of this work
ofl-1.1: permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode: permission is hereby granted free of charge to any person obtaining a copy of the unicode data
isc: permission to use copy modify and or distribute this software for any purpose
isc: permission to use copy modify and distribute this software for any purpose
postgresql: permission to use copy modify and distribute this software and its documentation for any purpose without fee
hpnd: permission to use copy modify and distribute this software and its documentation
hpnd-sell: permission to use copy modify distribute and sell this software and its documentation
bsd: redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause: neither the name of .{1,60} nor the names of its contributors
bsd-3-clause: neither the names? of .{1,60} may be used to endorse or promote products
bsd-4-clause: advertising materials mentioning features or use of this software must display
gpl: everyone is permitted to copy and distribute verbatim copies of this license document
gpl: program is free software you can redistribute it and or modify it
lgpl: library is free software you can redistribute it and or modify it
gfdl: permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
zlib: altered source versions must be plainly marked as such
zlib: origin of this software must not be misrepresented
unlicense: free and unencumbered software released into the public domain
wtfpl: do what the fuck you want to public license
beerware: beer ware license
apache-2.0: licensed under the apache license version 2(?: 0)? the license
mpl-2.0: source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1: contents of this file are subject to the mozilla public license version 1 1
bsl-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy
json: software shall be used for good not evil
cc0-1.0: waive all copyright and related or neighboring rights
cc0-1.0: waives all copyright and related or neighboring rights
commons-clause: commons clause license condition v1 0
sspl-1.0: offering the program as a service you must make the service source code available
artistic: package may be copied and distributed under the terms of the artistic license

[0.95] names with a version
agpl-3.0-or-later: gnu affero general public license (?:version |v )?v?3(?: 0)? or (?:at your option )?(?:any )?later
agpl-3.0: gnu affero general public license (?:version |v )?v?3(?: 0)?
agpl-1.0: affero general public license (?:version |v )?v?1(?: 0)?
agpl-3.0: affero general public license (?:version |v )?v?3(?: 0)?
agpl-3.0-or-later: agpl v?3(?: 0)? or later
agpl-3.0: agpl (?:version |v )?v?3(?: 0)?(?: only)?
agpl-3.0: agplv3
agpl-3.0: agpl3
lgpl-3.0-or-later: gnu lesser general public license (?:version |v )?v?3(?: 0)? or (?:at your option )?(?:any )?later
lgpl-2.1-or-later: gnu lesser general public license (?:version |v )?v?2 1 or (?:at your option )?(?:any )?later
lgpl-3.0: gnu lesser general public license (?:version |v )?v?3(?: 0)?
lgpl-2.1: gnu lesser general public license (?:version |v )?v?2 1
lgpl-2.0: gnu library general public license (?:version |v )?v?2(?: 0)?
lgpl-3.0-or-later: lgpl v?3(?: 0)? or later
lgpl-2.1-or-later: lgpl v?2 1 or later
lgpl-3.0: lgpl (?:version |v )?v?3(?: 0)?(?: only)?
lgpl-2.1: lgpl (?:version |v )?v?2 1(?: only)?
lgpl-2.0: lgpl (?:version |v )?v?2(?: 0)?(?: only)?
lgpl-3.0: lgplv3
lgpl-2.1: lgplv2 1
lgpl-2.0: lgplv2
gfdl-1.3: gnu free documentation license (?:version |v )?v?1 3
gfdl-1.2: gnu free documentation license (?:version |v )?v?1 2
gfdl-1.1: gnu free documentation license (?:version |v )?v?1 1
gfdl-1.3: gfdl v?1 3
gfdl-1.2: gfdl v?1 2
gfdl-1.1: gfdl v?1 1
gpl-3.0-or-later: gnu general public license (?:version |v )?v?3(?: 0)? or (?:at your option )?(?:any )?later
gpl-2.0-or-later: gnu general public license (?:version |v )?v?2(?: 0)? or (?:at your option )?(?:any )?later
gpl-3.0: gnu general public license (?:version |v )?v?3(?: 0)?
gpl-2.0: gnu general public license (?:version |v )?v?2(?: 0)?
gpl-1.0: gnu general public license (?:version |v )?v?1(?: 0)?
gpl-3.0: gnu gpl (?:version |v )?v?3(?: 0)?
gpl-2.0: gnu gpl (?:version |v )?v?2(?: 0)?
gpl-2.0-classpath: gpl v?2(?: 0)? with classpath exception
gpl-3.0-or-later: gpl v?3(?: 0)? or later
gpl-2.0-or-later: gpl v?2(?: 0)? or later
gpl-3.0: gpl (?:version |v )?v?3(?: 0)?(?: only)?
gpl-2.0: gpl (?:version |v )?v?2(?: 0)?(?: only)?
gpl-3.0: gplv3
gpl-2.0: gplv2
gpl-3.0: gpl3
gpl-2.0: gpl2
apache-2.0: apache (?:software )?license (?:version |v )?v?2(?: 0)?
apache-1.1: apache (?:software )?license (?:version |v )?v?1 1
apache-1.0: apache (?:software )?license (?:version |v )?v?1(?: 0)?
apache-2.0: apache (?:version |v )?v?2 0
apache-2.0: apache2 license
apache-2.0: asl v?2 0
bsd-2-clause: bsd 2 clause
bsd-3-clause: bsd 3 clause
bsd-4-clause: bsd 4 clause
bsd-0-clause: bsd 0 clause
bsd-2-clause: bsd two clause
bsd-3-clause: bsd three clause
bsd-4-clause: bsd four clause
bsd-2-clause: simplified bsd license
bsd-2-clause: freebsd license
bsd-3-clause: revised bsd license
bsd-3-clause: modified bsd license
bsd-0-clause: 0bsd
cc-by-nc-sa-4.0: cc by nc sa v?4(?: 0)?
cc-by-nc-sa-3.0: cc by nc sa v?3(?: 0)?
cc-by-nc-sa-2.5: cc by nc sa v?2 5
cc-by-nc-sa-2.0: cc by nc sa v?2(?: 0)?
cc-by-nc-nd-4.0: cc by nc nd v?4(?: 0)?
cc-by-nc-nd-3.0: cc by nc nd v?3(?: 0)?
cc-by-nc-nd-2.5: cc by nc nd v?2 5
cc-by-nc-nd-2.0: cc by nc nd v?2(?: 0)?
cc-by-nc-4.0: cc by nc v?4(?: 0)?
cc-by-nc-3.0: cc by nc v?3(?: 0)?
cc-by-nc-2.5: cc by nc v?2 5
cc-by-nc-2.0: cc by nc v?2(?: 0)?
cc-by-sa-4.0: cc by sa v?4(?: 0)?
cc-by-sa-3.0: cc by sa v?3(?: 0)?
cc-by-sa-2.5: cc by sa v?2 5
cc-by-sa-2.0: cc by sa v?2(?: 0)?
cc-by-nd-4.0: cc by nd v?4(?: 0)?
cc-by-nd-3.0: cc by nd v?3(?: 0)?
cc-by-nd-2.5: cc by nd v?2 5
cc-by-nd-2.0: cc by nd v?2(?: 0)?
cc-by-4.0: cc by v?4(?: 0)?
cc-by-3.0: cc by v?3(?: 0)?
cc-by-2.5: cc by v?2 5
cc-by-2.0: cc by v?2(?: 0)?
cc0-1.0: cc0 (?:1 0 )?universal
cc0-1.0: cc0 1 0
cc0-1.0: cc 0 1 0
cc-by-nc-sa-4.0: creative commons attribution non ?commercial share ?alike 4 0
cc-by-nc-sa-3.0: creative commons attribution non ?commercial share ?alike 3 0
cc-by-nc-nd-4.0: creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0
cc-by-nc-nd-3.0: creative commons attribution non ?commercial no ?deriv(?:ative)?s 3 0
cc-by-nc-4.0: creative commons attribution non ?commercial 4 0
cc-by-nc-3.0: creative commons attribution non ?commercial 3 0
cc-by-sa-4.0: creative commons attribution share ?alike 4 0
cc-by-sa-3.0: creative commons attribution share ?alike 3 0
cc-by-nd-4.0: creative commons attribution no ?deriv(?:ative)?s 4 0
cc-by-nd-3.0: creative commons attribution no ?deriv(?:ative)?s 3 0
cc-by-4.0: creative commons attribution 4 0
cc-by-3.0: creative commons attribution 3 0
mpl-2.0: mozilla public license (?:version |v )?v?2(?: 0)?
mpl-1.1: mozilla public license (?:version |v )?v?1 1
mpl-1.0: mozilla public license (?:version |v )?v?1(?: 0)?
mpl-2.0: mpl (?:version |v )?v?2(?: 0)?
mpl-1.1: mpl (?:version |v )?v?1 1
epl-2.0: eclipse public license (?:version |v )?v?2(?: 0)?
epl-1.0: eclipse public license (?:version |v )?v?1(?: 0)?
epl-2.0: epl v?2 0
epl-1.0: epl v?1 0
edl-1.0: eclipse distribution license (?:version |v )?v?1(?: 0)?
cddl-1.1: common development and distribution license (?:version |v )?v?1 1
cddl-1.0: common development and distribution license (?:version |v )?v?1(?: 0)?
cddl-1.1: cddl v?1 1
cddl-1.0: cddl v?1 0
cpl-1.0: common public license (?:version |v )?v?1(?: 0)?
cpal-1.0: common public attribution license (?:version |v )?v?1(?: 0)?
ipl-1.0: ibm public license (?:version |v )?v?1(?: 0)?
eupl-1.2: european union public licen[cs]e (?:version |v )?v?1 2
eupl-1.1: european union public licen[cs]e (?:version |v )?v?1 1
eupl-1.2: eupl (?:version |v )?v?1 2
eupl-1.1: eupl (?:version |v )?v?1 1
osl-3.0: open software license (?:version |v )?v?3(?: 0)?
osl-2.1: open software license (?:version |v )?v?2 1
osl-2.0: open software license (?:version |v )?v?2(?: 0)?
afl-3.0: academic free license (?:version |v )?v?3(?: 0)?
afl-2.1: academic free license (?:version |v )?v?2 1
afl-2.0: academic free license (?:version |v )?v?2(?: 0)?
artistic-2.0: artistic license (?:version |v )?v?2(?: 0)?
artistic-1.0: artistic license (?:version |v )?v?1(?: 0)?
bsl-1.0: boost software license (?:version |v )?v?1(?: 0)?
busl-1.1: business source license (?:version |v )?v?1 1
sspl-1.0: server side public license (?:version |v )?v?1(?: 0)?
elastic-2.0: elastic license (?:version |v )?v?2(?: 0)?
ofl-1.1: sil open font license (?:version |v )?v?1 1
ofl-1.0: sil open font license (?:version |v )?v?1(?: 0)?
odbl-1.0: open database license (?:odbl )?(?:version |v )?v?1(?: 0)?
odc-by-1.0: open data commons attribution license (?:version |v )?v?1(?: 0)?
pddl-1.0: open data commons public domain dedication and license
php-3.01: php license (?:version |v )?v?3 01
php-3.0: php license (?:version |v )?v?3(?: 0)?
zpl-2.1: zope public license (?:version |v )?v?2 1
zpl-2.0: zope public license (?:version |v )?v?2(?: 0)?
ecl-2.0: educational community license (?:version |v )?v?2(?: 0)?
upl-1.0: universal permissive license (?:version |v )?v?1(?: 0)?
mulan-psl-2.0: mulan permissive software license (?:version |v )?v?2
lppl-1.3c: latex project public license (?:version |v )?v?1 3c?
cecill-2.1: cecill v?2 1
cecill-2.0: cecill v?2(?: 0)?
cecill-b: cecill b
cecill-c: cecill c
apsl-2.0: apple public source license (?:version |v )?v?2(?: 0)?
rpl-1.5: reciprocal public license (?:version |v )?v?1 5
ogl-uk-3.0: open government licen[cs]e (?:version |v )?v?3(?: 0)?
ogl-uk-2.0: open government licen[cs]e (?:version |v )?v?2(?: 0)?
etalab-2.0: licence ouverte (?:version |v )?v?2(?: 0)?
nasa-1.3: nasa open source agreement (?:version |v )?v?1 3
llama-3: llama 3(?: \d)? community license
llama-2: llama 2 community license
openrail-m: bigscience open rail m
polyform-nc-1.0: polyform noncommercial license 1 0
polyform-sb-1.0: polyform small business license 1 0

[0.8] names alone
agpl: gnu affero general public license
agpl: affero general public license
agpl: agpl
lgpl: gnu lesser general public license
lgpl: gnu library general public license
lgpl: lgpl
gfdl: gnu free documentation license
gpl: gnu general public license
gpl: gnu public license
gpl: gnu gpl
gpl: gpl
apache: apache (?:software |public )?license
mit: mit license
mit: mit licensed
mit: expat license
x11: x11 license
bsd: bsd (?:style )?license
bsd: bsd licensed
isc: isc license
zlib: zlib (?:libpng )?license
libpng: libpng license
cc-by-nc-sa: cc by nc sa
cc-by-nc-nd: cc by nc nd
cc-by-nc: cc by nc
cc-by-sa: cc by sa
cc-by-nd: cc by nd
cc-by: cc by
cc-by-nc-sa: creative commons attribution non ?commercial share ?alike
cc-by-nc-nd: creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc: creative commons attribution non ?commercial
cc-by-sa: creative commons attribution share ?alike
cc-by-nd: creative commons attribution no ?deriv(?:ative)?s
cc-by: creative commons attribution
cc0-1.0: creative commons zero
cc0-1.0: cc0
creative-commons: creative commons licen[cs]e
mpl: mozilla public license
epl: eclipse public license
cddl: common development and distribution license
eupl: european union public licen[cs]e
osl: open software license
afl: academic free license
artistic: artistic license
bsl-1.0: boost software license
busl: business source license
sspl: server side public license
elastic: elastic license
ofl: sil open font license
ofl: open font license
odbl: open database license
odc-by: open data commons attribution license
postgresql: postgresql license
psf: python software foundation license
python: python license
ruby: ruby license
perl: same terms as perl itself
php: php license
openssl: openssl license
ssleay: ssleay license
ncsa: university of illinois ncsa open source license
ms-pl: microsoft public license
ms-rl: microsoft reciprocal license
w3c: w3c software notice and license
unicode: unicode license agreement
icu: icu license
vim: vim license
tcl: tcl tk license
sleepycat: sleepycat license
qpl: q public license
ntp: ntp license
unlicense: unlicense
wtfpl: wtfpl
fair: fair license
hpnd: historical permission notice and disclaimer
mulan-psl: mulan permissive software license
lppl: latex project public license
cecill: cecill
ogl-uk: open government licen[cs]e
etalab: licence ouverte
llama: llama community license
openrail: openrail
gemma: gemma terms of use

[0.4] notices that name no license
public-domain: public domain dedication
public-domain: dedicated to the public domain
all-rights-reserved: all rights reserved
proprietary: proprietary and confidential
no-commercial-use: non commercial use only
no-commercial-use: noncommercial use only
no-redistribution: redistribution is (?:strictly )?prohibited
no-redistribution: unauthorized copying of this file
spdx: spdx license identifier \w+
"""
