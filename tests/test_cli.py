from rowsmith.__main__ import JOBS, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in out] == list(JOBS)
    assert all(len(line.split()) > 1 for line in out)  # each job has a description
