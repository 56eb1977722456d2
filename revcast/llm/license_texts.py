"""Wording of common licenses and their notices, paragraph by paragraph.

Each entry has a label, the words as they stand in a text without punctuation,
and the key phrase without which the paragraph doesn't count.
"""

TEMPLATES = (
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation", "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
               "with the license", "apache license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction",
     "permission is hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted", "permission to use copy modify and or distribute"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    # Further paragraphs of whole licenses, which stand alone where a text quotes a part.
    ("mit", "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies "
            "of the software and to permit persons to whom the software is furnished to do so subject to the following conditions "
            "the above copyright notice and this permission notice shall be included in all copies or substantial portions of "
            "the software", "merge publish distribute sublicense and or sell copies"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following "
            "disclaimer", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
            "disclaimer in the documentation and or other materials provided with the distribution",
     "redistributions in binary form must reproduce"),
    ("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
            "derived from this software without specific prior written permission",
     "used to endorse or promote products derived from this software"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on "
               "an as is basis without warranties or conditions of any kind either express or implied see the license for the "
               "specific language governing permissions and limitations under the license",
     "software distributed under the license is distributed on an as is basis"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable "
             "for any damages arising from the use of this software permission is granted to anyone to use this software for any "
             "purpose including commercial applications and to alter it and redistribute it freely subject to the following "
             "restrictions", "to alter it and redistribute it freely"),
    ("zlib", "the origin of this software must not be misrepresented you must not claim that you wrote the original software",
     "origin of this software must not be misrepresented"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
              "accompanying documentation covered by this license the software to use reproduce display distribute execute and "
              "transmit the software", "any person or organization obtaining a copy of the software"),
    ("unlicense", "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use "
                  "compile sell or distribute this software either in source code form or as a compiled binary for any purpose "
                  "commercial or non commercial and by any means", "free and unencumbered software released into the public domain"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
     "waived all copyright and related or neighboring rights"),
)
