"""Lets Python workers import the package when tests start from another folder."""

import os
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(x for x in (ROOT, os.environ.get("PYTHONPATH")) if x)
sys.path[:0] = [ROOT, os.path.dirname(os.path.abspath(__file__))]
