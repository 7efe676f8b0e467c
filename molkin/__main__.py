from molkin.cli import main

main()
