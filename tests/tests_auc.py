"""Brute-force AUC used by several tests."""

def auc(labels, scores):
    pos = scores[labels == 1]
    neg = scores[labels != 1]
    wins = sum((p > neg).sum() + 0.5 * (p == neg).sum() for p in pos)
    return wins / (len(pos) * len(neg))

