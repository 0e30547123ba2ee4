"""Signatures of licence texts, notices and names.

A line holds the priority (1 is best), the label and the pattern. Patterns are
matched against lower-case words with one space between them, where "licence" is
spelled "license". The mark ``!`` follows the keyword: the pattern is tried only
where that word stands. Priority 1 is for licence texts, notices and identifiers,
2 for names, 3 for remarks that do not say which licence is meant.
"""

RULES = r"""
1 gpl-3-or-later (?:gnu )?general public license! (?:as published by the free software foundation )?(?:either )?(?:version |v)?3(?: 0)? (?:of the license )?or (?:at your option )?(?:any later version|later|newer)
1 gpl-2-or-later (?:gnu )?general public license! (?:as published by the free software foundation )?(?:either )?(?:version |v)?2(?: 0)? (?:of the license )?or (?:at your option )?(?:any later version|later|newer)
1 gpl-3 (?:gnu )?general public license! (?:as published by the free software foundation )?(?:version |v)?3(?: 0)?(?: only)?
1 gpl-2 (?:gnu )?general public license! (?:as published by the free software foundation )?(?:version |v)?2(?: 0)?(?: only)?
1 gpl-1 (?:gnu )?general public license! (?:version |v)?1(?: 0)?(?: only)?
1 gpl under the terms of the gnu general public license! as published by the free software foundation
1 gpl see the gnu general public license! for more details
1 gpl you should have received a copy of the gnu general public license!
1 gpl (?:released|distributed|published|available|provided|licensed) under (?:the )?(?:terms of )?(?:the )?(?:gnu )?general public license!
1 gpl the gnu general public license! is a free copyleft license
1 gpl-3-or-later gpl! (?:version |v)?3(?: 0)?(?: or later| or newer| or any later version)
1 gpl-2-or-later gpl! (?:version |v)?2(?: 0)?(?: or later| or newer| or any later version)
1 gpl-3 gpl! (?:version |v)?3(?: 0)?(?: only)?
1 gpl-2 gpl! (?:version |v)?2(?: 0)?(?: only)?
1 gpl-3-or-later gplv3! (?:or later|or newer|or any later version)
1 gpl-2-or-later gplv2! (?:or later|or newer|or any later version)
1 gpl-3 gplv3!(?: only)?
1 gpl-2 gplv2!(?: only)?
2 gpl (?:gnu )?general public license!
2 gpl (?:gnu )?gpl!(?: license)?
1 gpl-classpath-exception gpl! (?:version |v)?2(?: 0)? with classpath exception(?: 2 0)?
1 gpl-classpath-exception linking this library statically! or dynamically with other modules
1 gpl-font-exception gpl! (?:version |v)?[23](?: 0)? with font exception
1 gpl-gcc-exception gcc runtime library exception!
1 lgpl-3-or-later (?:gnu )?lesser general public license! (?:as published by the free software foundation )?(?:either )?(?:version |v)?3(?: 0)? (?:of the license )?or (?:at your option )?(?:any later version|later|newer)
1 lgpl-2.1-or-later (?:gnu )?lesser general public license! (?:as published by the free software foundation )?(?:either )?(?:version |v)?2 1 (?:of the license )?or (?:at your option )?(?:any later version|later|newer)
1 lgpl-2-or-later (?:gnu )?library general public license! (?:as published by the free software foundation )?(?:either )?(?:version |v)?2(?: 0)? (?:of the license )?or (?:at your option )?(?:any later version|later|newer)
1 lgpl-3 (?:gnu )?lesser general public license! (?:version |v)?3(?: 0)?(?: only)?
1 lgpl-2.1 (?:gnu )?lesser general public license! (?:version |v)?2 1(?: only)?
1 lgpl-2 (?:gnu )?library general public license! (?:version |v)?2(?: 0)?(?: only)?
1 lgpl see the gnu (?:lesser|library) general public license! for more details
1 lgpl you should have received a copy of the gnu (?:lesser|library) general public license!
1 lgpl-3-or-later lgpl! (?:version |v)?3(?: 0)? or (?:later|newer)
1 lgpl-2.1-or-later lgpl! (?:version |v)?2 1 or (?:later|newer)
1 lgpl-3 lgpl! (?:version |v)?3(?: 0)?(?: only)?
1 lgpl-2.1 lgpl! (?:version |v)?2 1(?: only)?
1 lgpl-2 lgpl! (?:version |v)?2(?: 0)?(?: only)?
1 lgpl-3 lgplv3!(?: only)?
1 lgpl-2 lgplv2!(?: only)?
2 lgpl (?:gnu )?(?:lesser|library) general public license!
2 lgpl (?:gnu )?lgpl!(?: license)?
1 agpl-3-or-later (?:gnu )?affero! general public license (?:as published by the free software foundation )?(?:either )?(?:version |v)?3(?: 0)? (?:of the license )?or (?:at your option )?(?:any later version|later|newer)
1 agpl-3 (?:gnu )?affero! general public license (?:version |v)?3(?: 0)?(?: only)?
1 agpl see the gnu affero! general public license for more details
1 agpl you should have received a copy of the gnu affero! general public license
1 agpl-3-or-later agpl! (?:version |v)?3(?: 0)? or (?:later|newer)
1 agpl-3 agpl! (?:version |v)?3(?: 0)?(?: only)?
1 agpl-3 agplv3!(?: only)?
2 agpl (?:gnu )?affero! (?:general )?public license
2 agpl (?:gnu )?agpl!(?: license)?
1 sspl server side public license! (?:version |v)?1
2 sspl server side public license!
2 sspl sspl!(?: v?1)?
1 gfdl permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation! license
1 gfdl with no invariant! sections(?: no front cover texts)?(?: and no back cover texts)?
2 gfdl (?:gnu )?free documentation! license(?: version 1 [123])?
2 gfdl gfdl!(?: 1 [123])?
1 apache licensed! under the apache license(?: version)?(?: 2(?: 0)?)?(?: the license)?
1 apache licensed! to the apache software foundation
1 apache you may not use this file except in compliance! with the license
1 apache you may obtain a copy of the license at http www apache! org licenses license 2 0
1 apache (?:released|distributed|published|available|provided|licensed) under (?:the )?(?:terms of )?(?:the )?apache! (?:software )?(?:public )?license(?: version)?(?: 2(?: 0)?)?
1 apache grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable! (?:copyright|patent) license
2 apache apache! (?:software )?(?:public )?license(?: version)?(?: [12](?: [01])?)?
2 apache apache! 2(?: 0)?
2 apache asl! 2(?: 0)?
2 apache licensed! (?:to you )?under (?:the )?(?:terms of )?(?:the )?apache
1 mit permission is hereby granted! free of charge to any person obtaining a copy
1 mit to deal in the software without restriction! including without limitation the rights to use copy modify
1 mit the above copyright notice and this permission notice shall be included in all copies! or substantial portions of the software
1 mit (?:released|distributed|published|available|provided|licensed) under (?:the )?(?:terms of )?(?:the )?(?:mit|expat)(?: x11)? license!
1 mit licensed! (?:to you )?under (?:the )?(?:terms of )?(?:the )?(?:mit|expat)
1 mit-0 mit no attribution(?: license!)
1 mit-0 licensed! under (?:the )?mit 0
2 mit (?:mit|expat)(?: style| public)? license!
2 mit license! (?:is |type )?(?:the )?(?:mit|expat)
1 x11 except as contained in this notice the name of the x consortium! shall not be used in advertising
2 x11 (?:mit )?x11 license!
1 bsd redistribution! and use in source and binary forms with or without modification are permitted
1 bsd redistributions! of source code must retain the above copyright notice
1 bsd redistributions! in binary form must reproduce the above copyright notice
1 bsd-3-clause neither the name of (?:[^ ]+ ){1,6}nor the names of its contributors! may be used to endorse
1 bsd-4-clause all advertising materials mentioning features or use of this software must display the following acknowledgement!
1 bsd (?:released|distributed|published|available|provided|licensed) under (?:the )?(?:terms of )?(?:the )?(?:new |modified |simplified |revised |original )?(?:[0234] clause )?bsd!(?: style)?(?: license)?
1 bsd-3-clause bsd! 3 clause(?: license)?
1 bsd-2-clause bsd! 2 clause(?: license)?
1 bsd-3-clause (?:3|three) clause bsd!(?: license)?
1 bsd-2-clause (?:2|two) clause bsd!(?: license)?
1 bsd-4-clause (?:4|four) clause bsd!(?: license)?
1 0bsd (?:0|zero) clause bsd!(?: license)?
2 0bsd 0bsd!(?: license)?
2 bsd (?:new |modified |simplified |revised |original )?bsd!(?: style)? license
1 isc permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted!
1 isc (?:released|distributed|published|available|provided|licensed) under (?:the )?(?:terms of )?(?:the )?isc license!
2 isc isc license!
1 hpnd permission to use copy modify and distribute this software and its documentation for any purpose (?:and )?without fee is hereby granted!
2 hpnd historical permission notice and disclaimer!
1 zlib this software is provided as is without any express or implied warranty! in no event will the authors be held liable
1 zlib altered! source versions must be plainly marked as such
1 zlib the origin of this software must not be misrepresented!
2 zlib zlib!(?: libpng)? license
2 zlib libpng! license
1 mpl this source code form is subject to the terms of the mozilla! public license(?: v 2 0)?
1 mpl the contents of this file are subject to the mozilla! public license
1 mpl if a copy of the mpl! was not distributed with this file
1 mpl incompatible with secondary licenses!
1 mpl licensed! under (?:the )?(?:terms of )?(?:the )?(?:mozilla public license|mpl)(?: version| v)?(?: [12](?: [01])?)?
2 mpl mozilla! public license(?: version| v)?(?: [12](?: [01])?)?
2 mpl mpl!(?: v?[12](?: [01])?)
2 npl netscape! public license
1 epl this program and the accompanying materials are made available under the terms of the eclipse! public license
2 epl eclipse! public license(?: version| v)?(?: [12](?: 0)?)?
2 epl epl!(?: v?[12](?: 0)?)
2 edl eclipse! distribution license
1 cpl this program and the accompanying! materials are made available under the terms of the common public license
2 cpl common public license!(?: version| v)?(?: 1 0)?
2 ipl ibm public license!
1 cddl subject to the terms of the common development and distribution license!
2 cddl common development and distribution license!(?: version)?(?: 1 [01])?
2 cddl cddl!(?: 1 [01])?
1 cc0 the person who associated a work with this deed! has dedicated the work to the public domain
1 cc0 waived! all copyright and related or neighboring rights
2 cc0 creative commons! (?:cc0|zero)(?: 1 0)?(?: universal)?
2 cc0 cc0!(?: 1 0)?(?: universal)?
1 cc-by-nc-nd licensed! under (?:a |the )?(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv[a-z]*)(?: [1-4] [05])?
1 cc-by-nc-sa licensed! under (?:a |the )?(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] [05])?
1 cc-by-nc licensed! under (?:a |the )?(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] [05])?(?! (?:nd|sa|no|share))
1 cc-by-nd licensed! under (?:a |the )?(?:cc by nd|creative commons attribution no ?deriv[a-z]*)(?: [1-4] [05])?
1 cc-by-sa licensed! under (?:a |the )?(?:cc by sa|creative commons attribution share ?alike)(?: [1-4] [05])?
1 cc-by licensed! under (?:a |the )?(?:cc by|creative commons attribution)(?: [1-4] [05])?(?! (?:nc|nd|sa|non|no|share))
2 cc-by-nc-nd creative commons! attribution non ?commercial no ?deriv[a-z]*(?: [1-4] [05])?
2 cc-by-nc-sa creative commons! attribution non ?commercial share ?alike(?: [1-4] [05])?
2 cc-by-nc creative commons! attribution non ?commercial(?: [1-4] [05])?(?! (?:nd|sa|no|share))
2 cc-by-nd creative commons! attribution no ?deriv[a-z]*(?: [1-4] [05])?
2 cc-by-sa creative commons! attribution share ?alike(?: [1-4] [05])?
2 cc-by creative commons! attribution(?: [1-4] [05])?(?! (?:nc|nd|sa|non|no|share))
2 cc-by-nc-nd cc! by nc nd(?: [1-4] [05])?
2 cc-by-nc-sa cc! by nc sa(?: [1-4] [05])?
2 cc-by-nc cc! by nc(?: [1-4] [05])?(?! (?:nd|sa))
2 cc-by-nd cc! by nd(?: [1-4] [05])?
2 cc-by-sa cc! by sa(?: [1-4] [05])?
2 cc-by cc! by(?: [1-4] [05])(?! (?:nc|nd|sa))
3 creative-commons creative commons!(?: license)?
2 bsd license! (?:is |type )?(?:the )?bsd
2 isc license! (?:is |type )?(?:the )?isc
2 zlib license! (?:is |type )?(?:the )?zlib
2 mpl license! (?:is |type )?(?:the )?mpl
2 boost license! (?:is |type )?(?:the )?boost
1 unlicense this is free and unencumbered! software released into the public domain
2 unlicense (?:the )?unlicense!(?: license)?
1 wtfpl you just do what the fuck! you want to
2 wtfpl wtfpl!(?: license)?
1 public-domain (?:released|dedicated|placed|donated) (?:in|into|to) the public domain!
3 public-domain (?:is|are) in the public domain!
1 boost distributed under the boost! software license(?: version 1 0)?
1 boost permission is hereby granted! free of charge to any person or organization obtaining a copy
2 boost boost! (?:software )?license(?: version)?(?: 1 0)?
2 boost bsl! 1 0
1 busl use of the licensed! work in production is not granted
2 busl business source license!(?: 1 1)?
2 busl busl! 1 1
1 artistic this package may be copied under the terms of either the gnu general public license or the artistic! license
2 artistic (?:clarified )?artistic! license(?: [12](?: 0)?)?
3 perl under the same terms as perl! itself
2 afl academic free license!(?: version| v)?(?: [123] [01])?
2 osl open software license!(?: version| v)?(?: [123] [01])?
2 osl osl! [123] [01]
2 ecl educational community license!(?: version)?(?: 2 0)?
2 eupl european union public license!(?: v)?(?: 1 [012])?
2 eupl eupl!(?: v?1 [012])?
2 cecill cecill!(?: [abc]|(?: v?[12](?: [01])?))?(?: license)?
1 ofl this font software is licensed under the sil open font license!(?: version 1 1)?
1 ofl reserved! font name
2 ofl (?:sil )?open font license!(?: version| v)?(?: 1 [01])?
2 ofl sil! ofl(?: 1 [01])?
2 odbl open (?:data commons open )?database license!(?: 1 0)?
2 odbl odbl!(?: 1 0)?
2 odc-by open data commons attribution license!
2 pddl public domain dedication and license!
2 ms-pl microsoft public license!
2 ms-rl microsoft reciprocal license!
2 ms-pl ms pl(?: license!)
2 ms-rl ms rl(?: license!)
2 ncsa (?:university of illinois ncsa|ncsa)(?: open source)? license!
1 openssl this product includes software developed by the openssl! project
2 openssl openssl! license
1 ssleay this product includes cryptographic! software written by eric young
2 php php license!(?: version)?(?: 3 0(?: ?1)?)?
2 postgresql postgresql! license
1 psf psf! is making python available to licensee on an as is basis
2 psf python software foundation license!(?: version 2)?
2 psf psf! license(?: agreement)?
2 qpl q public license!
2 ruby ruby license!
2 json json license!
1 json the software shall be used for good not evil!
2 sleepycat sleepycat! license
2 vim vim license!
2 w3c w3c!(?: software)?(?: notice and)?(?: document)? license
2 zpl zope! public license(?: version)?(?: [12] [01])?
2 lppl latex! project public license(?: version)?(?: 1 [0-3][abc]?)?
1 lppl this work may be distributed and or modified under the conditions of the latex! project public license
2 lppl lppl!(?: 1 [0-3][abc]?)?
2 apsl apple public source license!
2 nasa nasa open source agreement!
2 cal cryptographic autonomy! license
2 upl universal permissive! license
2 blueoak blue oak model license!
2 mulan mulan! (?:psl|permissive software license)(?: v?[12])?
2 unicode unicode license! agreement
2 icu icu license!
2 curl curl! license
2 libtiff libtiff! license
2 ijg independent jpeg! group(?: license)?
2 ftl freetype! (?:project )?license
2 naist naist! license
2 beerware beerware! license
1 beerware you can buy me a beer! in return
2 elastic elastic license!(?: 2 0)?
2 polyform polyform! (?:noncommercial|shield|strict|small business|internal use)(?: license)?(?: 1 0 0)?
2 openrail (?:creativeml |bigscience |bigcode )?open ?rail! ?m?(?: license)?
2 llama-community llama [234](?: [123])? community license!
2 commons-clause commons clause! license condition
1 proprietary unauthorized! copying of this file via any medium is strictly prohibited
1 proprietary may not be reproduced! or (?:distributed|transmitted) in any form
2 proprietary proprietary! and confidential
2 proprietary end user license! agreement
3 proprietary all rights reserved!
1 gpl-2 spdx! license identifier gpl 2 0(?: only)?(?! or)
1 gpl-3 spdx! license identifier gpl 3 0(?: only)?(?! or)
1 gpl-2-or-later spdx! license identifier gpl 2 0 or later
1 gpl-3-or-later spdx! license identifier gpl 3 0 or later
1 lgpl spdx! license identifier lgpl (?:2 0|2 1|3 0)(?: only| or later)?
1 agpl-3 spdx! license identifier agpl 3 0(?: only| or later)?
1 apache spdx! license identifier apache [12] [01]
1 mit spdx! license identifier mit
1 bsd-2-clause spdx! license identifier bsd 2 clause
1 bsd-3-clause spdx! license identifier bsd 3 clause
1 isc spdx! license identifier isc
1 mpl spdx! license identifier mpl [12] [01]
1 epl spdx! license identifier epl [12] 0
1 cc0 spdx! license identifier cc0 1 0
1 zlib spdx! license identifier zlib
1 boost spdx! license identifier bsl 1 0
1 unlicense spdx! license identifier unlicense
1 ofl spdx! license identifier ofl 1 [01]
3 copyleft copyleft! license
3 free-software this (?:program|library) is free software you can redistribute! it and or modify it
3 no-warranty without even the implied warranty of merchantability! or fitness for a particular purpose
3 no-warranty the software is provided as is without warranty! of any kind
3 open-source (?:released|distributed|published|available|provided|licensed) under an? (?:open source|permissive|free software) license!
"""
