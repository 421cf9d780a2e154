"""Signatures of licence statements, most specific first.

Each line is a label and a pattern over a text's words: lower case, one blank
between them, no punctuation, British spelling changed to "license". The word
after ``=`` is the rule's keyword, near which alone the pattern is tried.
"""

SIGNATURES = r"""
spdx-gpl-3.0-or-later      spdx =license identifier gpl 3 0 or later
spdx-gpl-3.0               spdx =license identifier gpl 3 0( only)?
spdx-gpl-2.0-or-later      spdx =license identifier gpl 2 0 or later
spdx-gpl-2.0               spdx =license identifier gpl 2 0( only)?
spdx-lgpl                  spdx =license identifier lgpl [23] [01]( only| or later)?
spdx-agpl-3.0              spdx =license identifier agpl 3 0( only| or later)?
spdx-apache-2.0            spdx =license identifier apache 2 0
spdx-mit                   spdx =license identifier mit
spdx-bsd                   spdx =license identifier bsd [0234] clause
spdx-mpl-2.0               spdx =license identifier mpl 2 0
spdx-cc                    spdx =license identifier cc (by|0)( nc| sa| nd)* \d \d
spdx-other                 spdx =license identifier \w+( \d \d)?

agpl-3.0-or-later          gnu affero general public =license( as published by the free software foundation)? (either )?version 3( 0)?( of the license)? or( at your option)? any later version
agpl-3.0                   gnu affero general public =license (v|version )3( 0)?( only)?
agpl                       (gnu )?affero general public =license
agpl-3.0                   (gnu )?=agpl (v|version )?3( 0)?( only)?
agpl-3.0                   (gnu )?=agplv3
agpl                       under( the)?( gnu)? =agpl
lgpl-3.0-or-later          gnu lesser general public =license( as published by the free software foundation)? (either )?version 3( 0)?( of the license)? or( at your option)? any later version
lgpl-2.1-or-later          gnu lesser general public =license( as published by the free software foundation)? (either )?version 2 1( of the license)? or( at your option)? any later version
lgpl-3.0                   gnu (lesser|library) general public =license (v|version )3( 0)?( only)?
lgpl-2.1                   gnu (lesser|library) general public =license (v|version )2 1( only)?
lgpl-2.0                   gnu (lesser|library) general public =license (v|version )2( 0)?( only)?
lgpl                       (gnu )?(lesser|library) general public =license
lgpl-3.0                   (gnu )?=lgpl (v|version )?3( 0)?( only)?
lgpl-3.0                   (gnu )?=lgplv3
lgpl-2.1                   (gnu )?=lgpl (v|version )?2 1( only)?
lgpl-2.1                   (gnu )?=lgplv2 1
lgpl                       under( the)?( gnu)? =lgpl
gpl-3.0-or-later           gnu general public =license( as published by the free software foundation)? (either )?version 3( 0)?( of the license)? or( at your option)? any later version
gpl-2.0-or-later           gnu general public =license( as published by the free software foundation)? (either )?version 2( 0)?( of the license)? or( at your option)? any later version
gpl-3.0-classpath          (gnu )?general public =license version 3 with( the)? classpath exception
gpl-2.0-classpath          (gnu )?general public =license version 2 with( the)? classpath exception
gpl-3.0                    licensed under( the)?( terms of the)? gnu general public =license (v|version )?3( 0)?( only)?
gpl-2.0                    licensed under( the)?( terms of the)? gnu general public =license (v|version )?2( 0)?( only)?
gpl-3.0                    (gnu )?general public =license (v|version )?3( 0)?( only)?
gpl-2.0                    (gnu )?general public =license (v|version )?2( 0)?( only)?
gpl-1.0                    (gnu )?general public =license (v|version )?1( 0)?( only)?
gpl-3.0                    (gnu )?general public =license v3
gpl-2.0                    (gnu )?general public =license v2
gpl                        gnu general public =license
gpl-3.0-or-later           (gnu )?=gpl (v|version )?3( 0)?( or later| or newer)
gpl-2.0-or-later           (gnu )?=gpl (v|version )?2( 0)?( or later| or newer)
gpl-3.0                    (gnu )?=gpl (v|version )?3( 0)?( only| license)?
gpl-2.0                    (gnu )?=gpl (v|version )?2( 0)?( only| license)?
gpl-3.0                    (gnu )?=gplv3( only| license)?
gpl-2.0                    (gnu )?=gplv2( only| license)?
gpl                        under( the)?( gnu)? =gpl( license)?
gfdl                       gnu free documentation =license( version \d( \d)?)?
fsf-all-permissive         copying and distribution of this file with or without modification are permitted in any medium without =royalty

apache-2.0                 licensed under the apache =license version 2 0( the license)?
apache-2.0                 apache (software )?=license (v|version )?2( 0)?
apache-2.0                 apache =license v2( 0)?
apache-1.1                 apache (software )?=license (v|version )?1 1
apache-1.0                 apache (software )?=license (v|version )?1 0
apache-2.0                 =license apache 2 0
apache-2.0                 apache 2 0 =license
apache-2.0                 apache 2 =license
apache-2.0                 =licensed under( the)? apache (v|version )?2( 0)?
apache                     apache (software )?=license

mit                        permission is =hereby granted free of charge to any person obtaining a copy
mit-0                      mit no attribution =license
mit-0                      mit 0 =license
mit                        (released|licensed|available|distributed|published|provided) under( the)?( terms of the)? mit =license
mit                        =license mit
mit                        =licensed under( the)? mit
mit                        mit x11 =license
mit                        mit (style|like) =license
mit                        (the )?mit =license( mit)?
expat                      expat =license
x11                        x11 =license
isc                        permission to use copy modify and or distribute this software for any purpose with or without fee is =hereby granted
isc                        isc =license
isc                        =license isc
isc                        =licensed under( the)? isc
ntp                        ntp =license
hpnd                       historical =permission notice and disclaimer( license)?
zlib                       zlib( libpng)? =license
zlib                       =license zlib
libpng                     (libpng|png reference library) =license( version \d)?
boost-1.0                  boost software =license( version 1 0)?
boost-1.0                  =license bsl 1 0
unlicense                  (the )?=unlicense
unlicense                  this is free and unencumbered software released into the public =domain
wtfpl                      do what the \w+ you want to public =license( version \d)?
beerware                   beer ?ware =license( revision \d+)?
0bsd                       (bsd zero clause|zero clause bsd|0bsd) =license
bsd-4-clause               (bsd 4|bsd four|4|four) clause( bsd| original)? =license
bsd-3-clause-clear         bsd 3 clause clear =license
bsd-3-clause               (bsd 3|bsd three) clause( new| revised| modified)* =license
bsd-3-clause               (3|three) clause bsd =license
bsd-3-clause               (new|revised|modified) bsd =license
bsd-2-clause-patent        bsd 2 clause plus patent =license
bsd-2-clause               (bsd 2|bsd two) clause( simplified| freebsd)* =license
bsd-2-clause               (2|two) clause bsd =license
bsd-2-clause               (simplified bsd|freebsd) =license
bsd                        =redistribution and use in source and binary forms with or without modification are permitted
bsd                        =redistributions of source code must retain the above copyright notice
bsd                        bsd( style| like)? =license
bsd                        =license bsd
bsd                        =licensed under( the|a)? bsd

mpl-2.0                    subject to the terms of the mozilla public =license (v|version )2 0
mpl-2.0                    mozilla public =license (v|version )?2( 0)?
mpl-1.1                    mozilla public =license (v|version )?1 1
mpl-1.0                    mozilla public =license (v|version )?1 0
mpl                        mozilla public =license
mpl-2.0                    =mpl (v|version )?2 0
mpl-1.1                    =mpl (v|version )?1 1
epl-2.0                    eclipse public =license( v|) (version )?2 0
epl-1.0                    eclipse public =license( v|) (version )?1 0
epl                        eclipse public =license
edl-1.0                    eclipse distribution =license( v| version)?( 1 0)?
cddl-1.1                   common development and distribution =license( cddl)?( v| version)? 1 1
cddl-1.0                   common development and distribution =license( cddl)?( v| version)? 1 0
cddl                       common development and distribution =license
cpl-1.0                    common public =license( v| version)?( 1 0)?
cpal-1.0                   common public attribution =license( v| version)?( 1 0)?
ipl-1.0                    ibm public =license( v| version)?( 1 0)?
eupl-1.2                   european union public =license( eupl)?( v| version)? 1 2
eupl-1.1                   european union public =license( eupl)?( v| version)? 1 1
eupl                       european union public =license
osl-3.0                    open software =license( v| version)?( 3 0)?
afl-3.0                    academic free =license( v| version)?( \d \d)?
artistic-2.0               artistic =license( v| version)? 2( 0)?
artistic-1.0               artistic =license( v| version)? 1( 0)?
artistic                   artistic =license
perl                       under the same =terms as perl itself
python-2.0                 python software foundation =license( version \d)?
python                     (python|psf) =license( agreement)?
php-3.01                   php =license( version)?( 3 01?)?
ruby                       ruby s? ?=license
postgresql                 postgresql =license
openssl                    openssl( and ssleay)? =license
openldap                   openldap public =license( version \d \d)?
ncsa                       (university of illinois )?ncsa( open source)? =license
w3c                        w3c software( notice)?( and)?( document)? =license
unicode                    unicode( data files and software)? =license( agreement)?
curl                       curl =license
vim                        vim =license
tcl                        tcl( tk)? =license
sleepycat                  sleepycat( public)? =license
qpl-1.0                    q public =license( version 1 0)?
npl                        netscape public =license( version \d \d)?
apsl-2.0                   apple public source =license( version \d \d)?
ms-pl                      microsoft public =license( ms pl)?
ms-rl                      microsoft reciprocal =license( ms rl)?
lppl-1.3c                  latex project public =license( version \d \d\w?)?
ofl-1.1                    sil open font =license( version 1 [01])?
mulan-psl-2.0              mulan permissive software =license( v2| version 2)?
upl-1.0                    universal permissive =license( v| version)?( 1 0)?
blueoak-1.0                blue oak model =license( 1 0 0)?
cecill-2.1                 cecill( free software)? =license( agreement)?( version \d \d)?
elastic-2.0                elastic =license( version)?( 2 0)?
sspl-1.0                   server side public =license( v1| version 1)?
busl-1.1                   business source =license( v| version)?( 1 1)?
polyform                   polyform \w+ =license( \d \d \d)?
confluent                  confluent community =license( agreement)?( version 1 0)?
commons-clause             commons clause =license( condition)?( v| version)?( 1 0)?
llama                      llama \d?( \d)? ?community =license( agreement)?
openrail                   (bigscience |creativeml )?(open )?(open)?rail( m)? =license

cc0-1.0                    (creative commons )?=cc0( 1 0)?( universal)?( public domain dedication)?
cc0-1.0                    public =domain dedication( license)?
cc-by-nc-nd                creative =commons attribution non ?commercial no ?deriv(ative|ative work|ative works|s)( \d \d)?( international| unported)?( public)?( license)?
cc-by-nc-sa                creative =commons attribution non ?commercial share ?alike( \d \d)?( international| unported)?( public)?( license)?
cc-by-nc                   creative =commons attribution non ?commercial( \d \d)?( international| unported)?( public)?( license)?
cc-by-nd                   creative =commons attribution no ?deriv(ative|atives|s)( \d \d)?( international| unported)?( public)?( license)?
cc-by-sa                   creative =commons attribution share ?alike( \d \d)?( international| unported)?( public)?( license)?
cc-by                      creative =commons attribution( \d \d)?( international| unported)?( public)?( license)?
cc                         (under )?(a )?creative =commons( license)?
cc-by-nc-nd                (licensed under )?(a )?=cc by nc nd( \d \d)?( license)?
cc-by-nc-sa                (licensed under )?(a )?=cc by nc sa( \d \d)?( license)?
cc-by-nc                   (licensed under )?(a )?=cc by nc( \d \d)?( license)?
cc-by-nd                   (licensed under )?(a )?=cc by nd( \d \d)?( license)?
cc-by-sa                   (licensed under )?(a )?=cc by sa( \d \d)?( license)?
cc-by                      (licensed under )?(a )?=cc by( \d \d)?( license)?
odbl-1.0                   (open data commons )?open database =license( odbl)?( v| version)?( 1 0)?
odc-by-1.0                 open data commons attribution =license( odc by)?( v| version)?( 1 0)?
pddl-1.0                   public domain dedication and =license( pddl)?( 1 0)?
cdla                       community data =license agreement( permissive| sharing)?( version)?( \d \d)?
ogl-uk-3.0                 open government =license( v3 0| version 3 0)?
etalab-2.0                 (etalab )?open =license( version)? 2 0
art-libre                  (free art|art libre) =license( \d \d)?

public-domain              (is|are|placed|released|dedicated|put)( in| into| to)? the public =domain
proprietary                (proprietary|commercial|evaluation|trial) =license( agreement)?
proprietary                end user =license agreement
proprietary                may not be (copied|reproduced|distributed|redistributed)( \w+){0,8} without( the)?( prior| express| written)* =permission
all-rights-reserved        all rights =reserved
copyright                  =copyright( c)?( by)? (19|20)\d\d( (19|20)\d\d)*
no-warranty                without =warranty of any kind( express or implied)?
no-warranty                without any =warranty
other                      =licensed under( the)?( terms of)?( the)? \w+
other                      =license agreement
"""


def signatures() -> list[tuple[str, str, str]]:
    """Keyword, label and pattern of every rule, in order."""
    rules = [line.split(None, 1) for line in SIGNATURES.splitlines() if line.strip()]
    return [(pattern.split("=", 1)[1].split(" ")[0].rstrip("()?"), label, pattern.strip()) for label, pattern in rules]
