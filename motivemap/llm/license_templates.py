"""Default templates for the license scan."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that identifies the license ``label``.

    Similarity is 1 minus the word-level edit distance divided by the template's word count, so a
    ``min_similarity`` of 1 requires an exact phrase match.
    """

    label: str
    text: str
    min_similarity: float = 0.8


# Phrases that identify a license unambiguously.
PHRASES = (
    Template("mit", "under the mit license", 1.0),
    Template("apache-2", "apache license version 2", 1.0),
    Template("cc-by-nc", "cc by nc", 1.0),
)

# Common license statements, and the standard notices prescribed by the licenses themselves.
NOTICES = (
    Template("all-rights-reserved", "All rights reserved"),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template("cc-by", "Creative Commons Attribution 4.0 International License", 0.9),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl-2", "licensed under the GNU General Public License, version 2", 0.9),
    Template(
        "gpl-2",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation; either version 2 of the License",
    ),
    Template("gpl-3", "licensed under the GNU General Public License, version 3", 0.9),
    Template(
        "gpl-3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation, either version 3 of the License",
    ),
    Template(
        "agpl",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public"
        " License as published by the Free Software Foundation",
    ),
    Template(
        "lgpl",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public"
        " License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
