"""Wordings by which texts state a licence: notices, file headers and passages of the licences themselves."""

_GNU = ("is free software you can redistribute it and/or modify it under the terms of the {name} as published by the "
        "Free Software Foundation, either version {version} of the License, or (at your option) any later version")


def _gnu(name: str, version: str, *passages: str) -> tuple[str, ...]:
    """The usual notices of a GNU licence, then ``passages`` of its text."""
    return (f"licensed under the {name}, version {version}", f"{name} version {version}", f"{name} v{version}.0"
            if "." not in version else f"{name} v{version}", _GNU.format(name=name, version=version), *passages)


#: Wordings by licence.  Case and punctuation do not count.
WORDINGS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "released under the Apache License 2.0",
        "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. \"License\" shall mean the terms and "
        "conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document."),
    "MIT": (
        "Released under the MIT License",
        "licensed under the MIT License",
        "distributed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",),
    "GPL-2.0": _gnu(
        "GNU General Public License", "2",
        "The licenses for most software are designed to take away your freedom to share and change it. By contrast, the GNU "
        "General Public License is intended to guarantee your freedom to share and change free software--to make sure the "
        "software is free for all its users."),
    "GPL-3.0": _gnu(
        "GNU General Public License", "3",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works. The licenses for "
        "most software and other practical works are designed to take away your freedom to share and change the works."),
    "LGPL-2.1": _gnu(
        "GNU Lesser General Public License", "2.1",
        "This license, the Lesser General Public License, applies to some specially designated software packages--typically "
        "libraries--of the Free Software Foundation and other authors who decide to use it.",
        "The licenses for most software are designed to take away your freedom to share and change it. By contrast, the GNU "
        "General Public Licenses are intended to guarantee your freedom to share and change free software--to make sure the "
        "software is free for all its users."),
    "LGPL-3.0": _gnu(
        "GNU Lesser General Public License", "3",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU "
        "General Public License, supplemented by the additional permissions listed below."),
    "AGPL-3.0": _gnu(
        "GNU Affero General Public License", "3",
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
        "specifically designed to ensure cooperation with the community in the case of network server software."),
    "MPL-2.0": (
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that "
        "creates, contributes to the creation of, or owns Covered Software."),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. THIS SOFTWARE IS PROVIDED BY",),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
        "for any purpose, including commercial applications, and to alter it and redistribute it freely",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose",),
    "CC0-1.0": (
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights "
        "(defined below) upon the creator and subsequent owner(s)",),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
}
