from stockferry.cli import main

main()
