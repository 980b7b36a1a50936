"""Signatures of licences that are quoted rather than named: characteristic sentences and file headers.

Each line has a label, the keyword that must be in a text for the pattern to be tried, and the pattern. Patterns read a
text's words, in lower case with one space between them: "and/or" is "and or", "don't" is "don t".
"""

TEXTS = r"""
0bsd | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is
afl-3.0 | academic | licensed under the academic free license(?: version)? 3 0
agpl-3.0 | affero | gnu affero general public license as published by the free software foundation(?: either version 3 of the license)?
agpl-3.0 | remotely | your modified version must prominently offer all users interacting with it remotely through a computer network .{0,80}opportunity to receive the corresponding source
apache-1.1 | foundation | this product includes software developed by the apache software foundation
apache-1.1 | apache | products derived from this software may not be called apache nor may apache appear in their name
apache-2.0 | compliance | you may not use this (?:file|work|software) except in compliance with the license
apache-2.0 | agreed | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
apache-2.0 | contributor | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache-2.0 | notices | you must cause any modified files to carry prominent notices stating that you changed the files
apache-2.0 | asf | licensed to the apache software foundation asf under one or more contributor license agreements
artistic-1.0 | maintains | the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains
artistic-2.0 | restriction | you are permitted to use the standard version and create and use modified versions for any purpose without restriction
artistic-2.0 | establishes | this license establishes the terms under which a given free software package may be copied
bsd-2-clause | freebsd | the views and conclusions contained in the software and documentation are those of the authors .{0,120}freebsd
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd | redistributions | redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
bsd | redistributions | redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
bsd-3-clause | endorse | neither the name of .{1,120}? nor the names of (?:its|their|any) contributors may be used to endorse or promote products derived from this software without specific prior written permission
bsd-3-clause | endorse | the names? of .{1,80}? may not be used to endorse or promote products derived from this software without specific prior written permission
bsd-3-clause-clear | patent | no express or implied licenses to any party s patent rights are granted by this license
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-protection | protection | bsd protection license
bsl-1.0 | boost | distributed under the boost software license(?: version)? 1 0
bsl-1.0 | reproduce | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license to use reproduce
busl-1.1 | production | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
busl-1.1 | change | effective on the change date .{0,200}licensor hereby grants you rights under the terms of the change license
cc-by | appropriate | you must give appropriate credit provide a link to the license and indicate if changes were made
cc-by | creativecommons | (?:https? )?(?:www )?creativecommons org licenses by [1-4] [05]
cc-by-nc | creativecommons | (?:https? )?(?:www )?creativecommons org licenses by nc [1-4] [05]
cc-by-nc | commercial | you may not use the material for commercial purposes .{0,80}license
cc-by-nc-nd | creativecommons | (?:https? )?(?:www )?creativecommons org licenses by nc nd [1-4] [05]
cc-by-nc-sa | creativecommons | (?:https? )?(?:www )?creativecommons org licenses by nc sa [1-4] [05]
cc-by-nd | creativecommons | (?:https? )?(?:www )?creativecommons org licenses by nd [1-4] [05]
cc-by-nd | distribute | if you remix transform or build upon the material you may not distribute the modified material .{0,80}license
cc-by-sa | creativecommons | (?:https? )?(?:www )?creativecommons org licenses by sa [1-4] [05]
cc-by-sa | remix | if you remix transform or build upon the material you must distribute your contributions under the same license as the original
cc0-1.0 | creativecommons | (?:https? )?(?:www )?creativecommons org publicdomain zero 1 0
cc0-1.0 | waived | (?:has|have) waived all copyright and related or neighboring rights to this work
cc0-1.0 | affirmer | affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders all of affirmer s copyright
cddl-1.0 | cddl | you may not use this file except in compliance with the license .{0,160}cddl
cddl-1.0 | common | the contents of this file are subject to the terms of the common development and distribution license
cecill-2.1 | cecill | this software is governed by the cecill(?: [bc])? license under french law
clickthrough | license | by (?:clicking|downloading|installing|using) .{1,80}? you (?:agree to|accept|are agreeing to) (?:be bound by )?(?:the terms of )?this license
commercial | software | this software is licensed for (?:internal|evaluation|non commercial) use only
confidential | confidential | this (?:document|file|software) contains (?:proprietary and )?confidential (?:and proprietary )?information .{0,120}(?:permission|license|copyright)
cpl-1.0 | common | the accompanying program is provided under the terms of this common public license
curl | copyright | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
ecl-2.0 | educational | licensed under the educational community license(?: version)? 2 0
elastic-2.0 | managed | you may not provide the software to third parties as a hosted or managed service
elastic-2.0 | elastic | licensed under the elastic license(?: version)?(?: 2 0)?
epl-1.0 | eclipse | this program and the accompanying materials are made available under the terms of the eclipse public license v(?:ersion)? ?1 0
epl-2.0 | eclipse | this program and the accompanying materials are made available under the terms of the eclipse public license(?: v(?:ersion)?)? ?2 0
eupl-1.2 | eupl | licensed under the eupl(?: version)?(?: v)? ?1 2(?: or as soon they will be approved)?
ftl | freetype | portions of this software are copyright .{1,60}? the freetype project
gfdl | documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
gfdl | invariant | with no invariant sections no front cover texts and no back cover texts .{0,160}license
gpl | gnu | this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl | gnu | you should have received a copy of the gnu general public license along with this (?:program|file|software|library|package)
gpl | merchantability | this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose
gpl | licenses | the licenses for most software are designed to take away your freedom to share and change it
gpl-1.0 | foundation | gnu general public license as published by the free software foundation either version 1
gpl-2.0 | foundation | gnu general public license as published by the free software foundation either version 2 of the license or (?:at your option )?any later version
gpl-2.0 | foundation | gnu general public license version 2(?: only)? as published by the free software foundation
gpl-2.0 | franklin | 51 franklin (?:street|st) fifth floor boston ma 02110 1301 usa .{0,200}license
gpl-3.0 | foundation | gnu general public license as published by the free software foundation either version 3 of the license or (?:at your option )?any later version
gpl-3.0 | convey | you may convey verbatim copies of the program s source code as you receive it in any medium .{0,300}license
gpl-3.0 | propagate | to propagate a work means to do anything with it that without permission would make you directly or secondarily liable
gpl-classpath | independent | as a special exception the copyright holders of this library give you permission to link this library with independent modules
hpnd | supporting | that both that copyright notice and this permission notice appear in supporting documentation
icu | unicode | permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
ijg | jpeg | this software is based in part on the work of the independent jpeg group
imagemagick | imagemagick | you may not use this file except in compliance with the license .{0,160}imagemagick
isc | isc | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that .{0,200}isc
isc | disclaims | the software is provided as is and the author disclaims all warranties with regard to this software
json | evil | the software shall be used for good not evil
lgpl | lesser | this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license
lgpl | lesser | you should have received a copy of the gnu lesser general public license along with this
lgpl-2.0 | library | gnu library general public license as published by the free software foundation either version 2
lgpl-2.1 | lesser | gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-2.1 | work | a program that contains no derivative of any portion of the library but is designed to work with the library .{0,300}license
lgpl-3.0 | lesser | gnu lesser general public license as published by the free software foundation either version 3
libpng | png | the png reference library is supplied as is
llama | llama | llama (?:2|3|3 1|3 2|3 3) (?:is licensed under the llama|community license agreement)
lppl-1.3c | latex | this work may be distributed and or modified under the conditions of the latex project public license
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | substantial | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit | merchantability | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement
mit | opensource | (?:https? )?(?:www )?opensource org licenses mit(?: license)?(?: php)?
mit-advertising | acknowledgment | the above copyright notice and this permission notice .{0,120}shall be included in all copies of the software and its documentation and acknowledgment shall be given in the documentation and (?:software packages|advertising)
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0 | mpl | if a copy of the mpl was not distributed with this file you can obtain one at
ms-pl | accompanying | this license governs use of the accompanying software if you use the software you accept this license
ms-rl | reciprocal | microsoft reciprocal license
ncsa | illinois | university of illinois (?:ncsa )?open source license
ncsa | ncsa | permission is hereby granted free of charge .{0,400}to deal with the software without restriction .{0,1200}ncsa
npl-1.1 | netscape | the contents of this file are subject to the netscape public license
odbl-1.0 | database | this .{1,80}? is made available under the open database license
odc-by | attribution | open data commons attribution license
ofl-1.1 | font | this font software is licensed under the sil open font license(?: version)?(?: 1 1)?
ofl-1.1 | reserved | no modified version of the font software may use the reserved font name
openldap | openldap | the openldap public license
openssl | openssl | this product includes software developed by the openssl project for use in the openssl toolkit
openssl | cryptographic | this product includes cryptographic software written by eric young
osl-3.0 | open | licensed under the open software license(?: version)? 3 0
php-3.01 | php | this source file is subject to version 3 0?1? ?of the php license
php-3.01 | php | products derived from this software may not be called php nor may php appear in their name
polyform | polyform | polyform (?:noncommercial|small business|shield|strict|perimeter|internal use|free trial) license
postgresql | documentation | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
proprietary | prohibited | unauthorized (?:copying|reproduction|use|distribution)(?: or (?:copying|reproduction|use|distribution))? of this (?:file|software|document|work) .{0,60}?is (?:strictly )?prohibited
proprietary | reproduced | no part of this (?:publication|document|book|work|website) may be reproduced .{0,200}?without (?:the )?(?:prior )?(?:written )?permission
proprietary | property | (?:is|are) the (?:sole |exclusive )?property of .{1,80}? and (?:is|are) protected by copyright
proprietary | may | may not be (?:published|reproduced|copied) (?:broadcast )?(?:rewritten )?(?:or )?(?:redistributed|republished) .{0,80}?(?:permission|copyright|consent)
psf-2.0 | nonexclusive | psf hereby grants licensee a nonexclusive royalty free world wide license to reproduce analyze test perform
public-domain | domain | this is free and unencumbered software released into the public domain
public-domain | domain | (?:this|the) (?:work|file|software|code|document) (?:is|has been|was) (?:placed|released|dedicated|put) (?:in|into|to) the public domain
public-domain | government | as a work of the united states government .{0,120}?public domain
python-cnri | cnri | cnri hereby grants licensee a nonexclusive royalty free world wide license
qpl-1.0 | license | q public license(?: version)?(?: 1 0)?
rail | license | open (?:rail|responsible ai)(?: [ms])? license
rail | restrictions | use based restrictions as referenced in paragraph 5 .{0,300}license
ruby | restriction | you may make and give away verbatim copies of the source form of the software without restriction provided that you duplicate all of the original copyright notices
shared-source | reference | you may use the software for reference use only
sleepycat | redistributions | redistributions in any form must be accompanied by information on how to obtain complete source code
sspl-1.0 | service | if you make the functionality of the program or a modified version available to third parties as a service .{0,300}license
sspl-1.0 | license | server side public license(?: version 1)?
ubuntu-font | font | ubuntu font licen[cs]e
unicode | unicode | unicode inc license agreement data files and software
unlicense | distribute | anyone is free to copy modify publish use compile sell or distribute this software
unlicense | unlicense | (?:for more information please refer to )?(?:https? )?(?:www )?unlicense org
upl-1.0 | universal | universal permissive license(?: version)?(?: v)? ?1 0
vim | vim | vim is charityware you can use and copy it
w3c | w3c | w3c software (?:and document )?notice and license
wtfpl | license | do what the fuck you want to public license
x11 | authorization | except as contained in this notice the name of .{1,80}? shall not be used in advertising or otherwise to promote the sale use or other dealings in this software without prior written authorization
xfree86 | xfree86 | this product includes software developed by the xfree86 project
zlib | altered | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
zlib | implied | this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages
zpl-2.1 | zope | zope public license(?: zpl)?(?: version)? 2 [01]
"""


def signatures() -> list[tuple[str, str, str]]:
    """(label, keyword, pattern) of every line."""
    return [tuple(part.strip() for part in line.split(" | ")) for line in TEXTS.strip().splitlines()]
